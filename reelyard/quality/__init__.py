"""Data quality checks that find and count constraint violations and validate rows for loading."""
