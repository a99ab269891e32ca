"""Small DataFrames built from literals, such as labels or model weights."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_array(rows: Iterable[Sequence[Any]], schema_ddl: str) -> Column:
    """Convert ``rows`` to a constant array of structs with the schema ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows``. Unlike ``createDataFrame``, it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(inline(literal_array(rows, schema_ddl)))


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it is pruned from joins and unions."""
    return create_literal_df(spark, [], schema_ddl).limit(0)
