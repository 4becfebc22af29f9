"""Readers and writers for Parquet inputs, the forum store, databases and exported files."""
