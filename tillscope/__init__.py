"""Spark analytics for the interaction log of an online shop.

``operators`` and ``models`` work on DataFrames, ``jobs`` and ``streaming`` maintain persisted
tables, and ``plans`` binds each of them to a directory of Parquet tables.
"""

__version__ = "0.1.0"
