"""Readers and writers for Parquet tables, CSV files, the shop database and scratch storage."""
