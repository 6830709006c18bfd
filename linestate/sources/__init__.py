"""Readers and writers: CSV, Parquet, relational databases and shared scratch space."""
