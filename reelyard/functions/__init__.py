"""Column expressions shared by the jobs. All use built-in Spark functions, with no Python UDFs."""
