"""Data sources and sinks: Parquet tables, vendor JSON, broker CSV and relational databases."""
