"""Sinks for data and job progress: files, Parquet tables and databases."""
