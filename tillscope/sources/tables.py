"""Input tables, read from a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope import schemas

TABLE_SCHEMAS = {
    "interactions": schemas.INTERACTIONS,
    "interaction_uploads": schemas.UPLOADS,
    "interaction_lines": schemas.ARCHIVED_LINES,
    "events": schemas.EVENT_LOG,
    "part": schemas.CATALOGUE,
    "orders": schemas.ORDERS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's Parquet file or directory using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
