"""Readers and writers: Parquet tables, CSV files and uploaded CSV bodies, keyed tables."""
