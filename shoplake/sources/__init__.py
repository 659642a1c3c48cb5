"""Reading source tables and writing and reading the Parquet lake."""
