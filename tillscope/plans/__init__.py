"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds Parquet tables.

If a query can be expressed in SQL, a ``*_SQL`` constant next to the function provides a simple,
unoptimized DuckDB reference implementation. The tests check that the two results match.

Queries that write data use a new directory under ``spark.checkpoint.dir``. To persist such a table,
use the classes and functions in ``jobs`` and ``streaming`` with your own output directory.
"""
