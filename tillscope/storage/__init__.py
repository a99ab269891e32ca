"""Persistence for results and intermediate data, always on storage shared by all executors."""
