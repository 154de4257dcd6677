"""Readers and writers: CSV files, Parquet tables and relational databases."""
