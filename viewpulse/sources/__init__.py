"""Readers and writers: Parquet tables, landed log files, published tables."""
