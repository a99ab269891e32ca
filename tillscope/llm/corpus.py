"""Column expressions and DataFrame helpers shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)

# Operators that return their input pack it into this struct column, so the caller's column names
# cannot collide with internal ones.
ROW_COLUMN = "row"

MAX_BROADCAST_KEYS = 500_000


def pack_row() -> Column:
    return struct("*").alias(ROW_COLUMN)


def unpack_row(df: DataFrame, **outputs: Column) -> DataFrame:
    """Expand ``ROW_COLUMN`` and add ``outputs``, replacing any columns with the same name."""
    row = col(ROW_COLUMN)
    for name, value in outputs.items():
        row = row.withField(name, value)
    return df.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def tie_breaker() -> Column:
    """Return a deterministic sort key for rows with the same id and text, using their other columns."""
    return col(ROW_COLUMN).dropFields("text").cast("string")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the full text with each invalid UTF-8 byte sequence replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_size() -> Column:
    """Return the text length in UTF-8 bytes, plus one for the terminator."""
    return octet_length(text_or_empty()).cast("long") + 1


def corpus_size(docs: DataFrame) -> int:
    return docs.agg(F.sum(text_size())).first()[0] or 0


def document_digest() -> Column:
    """Return a digest that matches only for rows with the same id (null-safe) and the same text."""
    return unhex(sha2(concat_ws("", doc_id(), lit(":"), text_or_empty()), 256))


def held_out(num_folds: int) -> Column:
    """Flag about one in ``num_folds`` documents as held out by hashing the id; false for null ids."""
    return (crc32(doc_id().cast("string").cast("binary")) % num_folds).eqNullSafe(1)


def first_row_per_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first row per ``key``. Each task shuffles only its local first, avoiding key skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") == 1).drop("place")


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for short keys if ``row_count`` is small; otherwise let them shuffle."""
    return broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys
