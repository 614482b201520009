"""Readers and writers for Parquet datasets, CSV deliveries, catalog tables and scratch storage."""
