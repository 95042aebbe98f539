"""Transformations from DataFrames to DataFrames. Nothing here reads, writes or starts a job."""
