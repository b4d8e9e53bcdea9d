"""Batch jobs that write data: fetching, loading, repairing and publishing."""
