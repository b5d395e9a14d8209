"""Readers and writers for Parquet exports, CSV files, published tables and scratch storage."""
