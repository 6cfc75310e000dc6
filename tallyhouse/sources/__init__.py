"""Readers and writers for Parquet tables, CSV staging files, databases and the weather service."""
