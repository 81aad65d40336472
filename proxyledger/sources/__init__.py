"""Data sources and sinks: log files, Parquet tables, CSV files and SQL databases."""
