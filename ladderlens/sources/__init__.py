"""Readers and writers for snapshot folders, archives, Parquet tables and scratch space."""
