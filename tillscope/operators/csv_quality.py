"""Data quality checks on raw CSV lines with columns ``line_id``, ``file_name`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    when,
)

from tillscope.functions.labels import first_match
from tillscope.functions.parsing import parse_timestamp, parse_number, parse_integer
from tillscope.operators.cleaning import REQUIRED_COLUMNS
from tillscope.schemas import INTERACTIONS
from tillscope.sources.csv import split_records, parse_field


def column_types(lines: DataFrame) -> DataFrame:
    """Count the values that parse as each type and infer the narrowest type, per file and column.

    Every record is checked, which reveals when a single bad value forces a column to ``string``.
    """
    text = col("text")
    non_null_count = col("filled")
    # Map each type, narrowest first, to the count column that must equal the non-null count.
    type_count_cols = {
        "int": "ints",
        "bigint": "whole_numbers",
        "double": "numbers",
        "timestamp": "times",
    }
    type_checks = (
        ((non_null_count > 0) & (col(count_col) == non_null_count), dtype)
        for dtype, count_col in type_count_cols.items()
    )
    return (
        split_records(lines)
        .unpivot("file_name", INTERACTIONS.names, "column_name", "text")
        .withColumn("whole", parse_integer(text))
        .groupBy("file_name", "column_name")
        .agg(
            count(text).alias("filled"),
            count_if(col("whole").between(-(2**31), 2**31 - 1)).alias("ints"),
            count("whole").alias("whole_numbers"),
            count(parse_number(text)).alias("numbers"),
            count(parse_timestamp(text)).alias("times"),
        )
        .withColumn("inferred_type", first_match(type_checks, "string"))
        .drop("ints")
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that ingestion would drop or silently alter, with error codes in ``problems``.

    ``no_<column>`` marks a missing or unparseable required value, which also sets ``dropped``.
    ``bad_<column>`` marks an optional value that is present but unparseable, and ``field_count``
    marks a line with too few or too many fields.
    """

    def get_error_code(name: str) -> Column:
        if name in REQUIRED_COLUMNS:
            return when(parse_field(name).isNull(), f"no_{name}")
        return when(parse_field(name).isNull() & isnotnull(name), f"bad_{name}")

    error_codes = [
        when(col("wrong_field_count"), "field_count"),
        *map(get_error_code, INTERACTIONS.names),
    ]
    return (
        split_records(lines)
        .select(
            *lines.columns,
            concat_ws(",", *error_codes).alias("problems"),
            coalesce(*map(get_error_code, REQUIRED_COLUMNS))
            .isNotNull()
            .alias("dropped"),
        )
        .where(col("problems") != "")
    )
