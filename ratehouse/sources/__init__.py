"""Readers and writers for input tables, versioned Parquet tables, drop folders and JSON Lines."""
