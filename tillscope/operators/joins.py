"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Row count above which a join key is treated as hot.
HOT_KEY_ROWS = 10_000

# Maximum number of summary rows to broadcast.
BROADCAST_KEYS = 10_000

# Width of the word index: a key bitmap holds at most 2**_BITMAP_BITS 64-bit words.
_BITMAP_BITS = 21


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    hot_key_threshold: int = HOT_KEY_ROWS,
    max_broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Inner-join ``rows`` to a ``summary`` with one row per key and its row count in ``count_col``.

    Adaptive query execution does not split a skewed join that reads directly from an aggregate, so
    the hottest keys use a broadcast join. The remaining keys use a shuffle join, and none of them
    has more than ``max(hot_key_threshold, total rows / max_broadcast_keys)`` rows. Join keys must
    not be null. ``rows`` is scanned twice.
    """
    join_keys = list(join_keys)
    summary = summary.where(col(count_col) > 0)
    # Sorting on every column keeps all summary subplans identical, so they reuse one shuffle.
    hot_summary = (
        summary.where(col(count_col) > hot_key_threshold)
        .orderBy(desc(count_col), *summary.columns)
        .limit(max_broadcast_keys)
    )
    hot_rows = rows.join(broadcast(hot_summary), join_keys)
    cold_rows = rows.join(broadcast(hot_summary), join_keys, "left_anti").join(
        summary, join_keys
    )
    return cold_rows.unionByName(hot_rows).drop(count_col)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to those matching ``keys`` without shuffling them, allowing false positives.

    A semi-join would shuffle all rows once ``keys`` is too large to broadcast. Instead, the keys
    are hashed into a fixed-size bitmap (a single-hash Bloom filter), and only its non-zero words
    are broadcast. The false positive rate is under 1% per million keys.
    """
    keys = keys.to(rows.select(*keys.columns).schema.toNullable())
    key_hash = xxhash64(*keys.columns)
    word = shiftrightunsigned(key_hash, 64 - _BITMAP_BITS)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word.alias("bitmap_word")).agg(
        bit_or(bit).alias("bitmap_bits")
    )
    is_set = (word == col("bitmap_word")) & (bit.bitwiseAND(col("bitmap_bits")) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def attach_row(rows: DataFrame, single: DataFrame) -> DataFrame:
    """Add the columns of ``single`` (at most one row) to every row, as nulls if it is empty."""
    subquery = single.select(struct(*single.columns)).scalar()
    return rows.withColumn("attached", subquery).select(*rows.columns, "attached.*")
