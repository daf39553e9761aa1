"""Import and export tables to and from SQL databases, via dump files or a direct connection."""
