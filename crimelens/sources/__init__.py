"""Readers and writers: CSV input files, the Parquet tables and stored results."""
