"""Batch jobs that load and update tables at the given paths."""
