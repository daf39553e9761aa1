"""Database-wide jobs that create, load and rebuild all ten tables."""
