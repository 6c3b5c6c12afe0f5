"""Readers and writers for input tables, the landing zone and the lake's Parquet tables."""
