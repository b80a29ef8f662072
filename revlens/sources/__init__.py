"""Readers and writers: Parquet tables, the raw review feed, and tab-separated review files."""
