"""Readers and writers for JSON Lines, Parquet, the data lake layout and mutable tables."""
