"""Table sources and sinks: Parquet directories, stores, feed files and databases."""
