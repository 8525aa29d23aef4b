"""Readers and writers: Parquet table folders, CSV and ORC files, catalog tables."""
