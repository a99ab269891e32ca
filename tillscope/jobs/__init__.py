"""Batch jobs that read from paths or DataFrames and persist their results to a store."""
