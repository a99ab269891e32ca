"""Byte-balanced sharding by histogram sort (Kale and Krishnan, 1993), using DataFrame functions.

Sample-based range partitioning balances row counts, and only approximately. Here, each pass counts
the exact bytes between candidate boundary keys (probes). Probes are refined around each boundary
that is still too far from its target. Once all are within tolerance, the rows are shuffled once.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillscope.llm import corpus
from tillscope.storage.scratch import Checkpoints, materialize

# Each shard is sorted as several ranges, one per task. Together with the two settings below, this
# limits the histogram collected in each pass to about six rows per range.
MAX_RANGES = 65_536
_PROBES_PER_PASS = 1024
_PROBES_PER_BOUNDARY = 4

# Ranges within a shard only add parallelism, so their bounds may be off by this fraction of a range.
_RANGE_TOLERANCE = 0.2

# Number of low bits in the sort key that break ties between duplicate texts.
_TIE_BREAK_BITS = 22


class RangeBoundary(NamedTuple):
    """The first key of a range and the number of rows with a smaller key.

    If a duplicate key prevents the boundary from meeting its tolerance, ``blocked_by`` is that key.
    """

    key: int
    rows_below: int
    blocked_by: int | None = None


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.005,
    range_bytes: int = 32 << 20,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot``, a contiguous 0-based index in the shard.

    A document's size is its UTF-8 byte length plus one, so a null or empty text has size 1. Rows
    are sorted by a hash of the text, giving a pseudorandom order independent of input partitioning.

    Each boundary is within ``tolerance``, a fraction of the shard size, of its target. Duplicate
    texts are adjacent and are only split where the tolerance requires it: by id, or by input
    position if the ids are also equal or null. A boundary that falls inside a long text moves to
    its nearer end, and with very few rows a shard may be empty. Each task sorts about
    ``range_bytes`` bytes.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = docs.select(
        corpus.pack_row(), _sort_key().alias("key"), corpus.text_size().alias("size")
    )
    with Checkpoints() as checkpoints:
        boundaries = find_range_boundaries(
            checkpoints.keep(keyed.drop(corpus.ROW_COLUMN)),
            num_shards,
            tolerance,
            range_bytes,
        )
        if tied_keys := {boundary.blocked_by for boundary in boundaries} - {None}:
            keyed = _break_ties(keyed, tied_keys)
            keys = checkpoints.keep(keyed.drop(corpus.ROW_COLUMN))
            boundaries = find_range_boundaries(keys, num_shards, tolerance, range_bytes)

    num_ranges = len(boundaries) + 1
    ranges_per_shard = num_ranges // num_shards
    row_offsets = [0, *(boundary.rows_below for boundary in boundaries)]
    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    range_window = Window.partitionBy("range").orderBy(
        "key", corpus.tie_breaker(), f"{corpus.ROW_COLUMN}.text"
    )
    ranked = (
        keyed.withColumn(
            "range", _bucket_index("key", [boundary.key for boundary in boundaries])
        )
        .repartitionById(num_ranges, "range")
        .withColumn("place", row_number().over(range_window))
    )
    return corpus.unpack_row(
        ranked,
        size=col("size"),
        shard=floor(col("range") / ranges_per_shard).cast("int"),
        slot=get(_long_array_literal(first_slots), col("range")) + col("place") - 1,
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`shard_documents` to a new ``output_dir`` without another shuffle.

    Each shard gets a partition directory, whose Parquet files each hold consecutive slots in order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_range_boundaries(
    keys: DataFrame, num_shards: int, tolerance: float, range_bytes: int
) -> list[RangeBoundary]:
    """Find ``key`` boundaries for ranges of near-equal ``size``, with the same number per shard."""
    buckets = _histogram(keys, [])
    if not buckets:
        return [RangeBoundary(0, 0)] * (num_shards - 1)
    total_size = buckets[0].size
    ranges_per_shard = max(
        min(-(-total_size // (num_shards * range_bytes)), MAX_RANGES // num_shards), 1
    )
    num_ranges = num_shards * ranges_per_shard

    while True:
        cum_sizes = [0, *accumulate(bucket.size for bucket in buckets)]
        cum_rows = [0, *accumulate(bucket.rows for bucket in buckets)]
        edges = [*(bucket.low for bucket in buckets), buckets[-1].high + 1]
        boundaries = []
        probes = set()
        unresolved_counts = Counter()
        for range_idx in range(1, num_ranges):
            target = total_size * range_idx / num_ranges
            max_error = (
                _RANGE_TOLERANCE / num_ranges
                if range_idx % ranges_per_shard
                else tolerance / num_shards
            )
            idx = bisect_right(cum_sizes, target) - 1
            nearest = (
                idx
                if target - cum_sizes[idx] <= cum_sizes[idx + 1] - target
                else idx + 1
            )
            bucket, exceeds_tolerance = (
                buckets[idx],
                abs(cum_sizes[nearest] - target) > max_error * total_size,
            )
            blocked_by = (
                bucket.low
                if exceeds_tolerance and bucket.low == bucket.high and bucket.rows > 1
                else None
            )
            boundaries.append(
                RangeBoundary(edges[nearest], cum_rows[nearest], blocked_by)
            )
            probes.update(edges[idx : idx + 2])
            if exceeds_tolerance and bucket.low < bucket.high:
                unresolved_counts[idx] += 1
        if not unresolved_counts:
            return boundaries
        probes_per_boundary = max(
            _PROBES_PER_PASS // unresolved_counts.total(), _PROBES_PER_BOUNDARY
        )
        for idx, num_unresolved in unresolved_counts.items():
            low, high, steps = (
                buckets[idx].low,
                buckets[idx].high,
                num_unresolved * probes_per_boundary,
            )
            probes.update(high - (high - low) * step // steps for step in range(steps))
        buckets = _histogram(keys, sorted(probes))


def _break_ties(keyed: DataFrame, tied_keys: set[int]) -> DataFrame:
    """Salt the low key bits by input position for rows that share a text hash with ``tied_keys``.

    Only these rows are checkpointed, so that a retried task sees the same keys.
    """
    text_hash = shiftright("key", _TIE_BREAK_BITS)
    is_tied = text_hash.isin([key >> _TIE_BREAK_BITS for key in tied_keys])
    salted = keyed.where(is_tied).withColumn(
        "key", _compose_key(text_hash, monotonically_increasing_id())
    )
    return keyed.where(~is_tied).union(materialize(salted))


def _histogram(keys: DataFrame, probes: Sequence[int]) -> list[Row]:
    """Return the key range, row count and size of each non-empty bucket between ``probes``.

    Buckets are sorted by key.
    """
    buckets = keys.groupBy(_bucket_index("key", probes).alias("cell")).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        count("*").alias("rows"),
        F.sum("size").alias("size"),
    )
    return sorted(buckets.collect())


def _bucket_index(key: str, probes: Sequence[int]) -> Column:
    """Count the sorted ``probes`` that are less than or equal to ``key``, using binary search."""
    probe_array = _long_array_literal(probes)
    strides = _long_array_literal(
        [1 << bit for bit in reversed(range(len(probes).bit_length()))]
    )

    def advance(idx: Column, stride: Column) -> Column:
        next_idx = (idx + stride).cast("int")
        return when(get(probe_array, next_idx - 1) <= col(key), next_idx).otherwise(idx)

    return aggregate(strides, lit(0), advance)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a single array constant. Passing a list to ``lit`` creates an expression per element."""
    return from_json(lit(json.dumps(values)), "array<long>")


def _sort_key() -> Column:
    text_hash = shiftrightunsigned(
        xxhash64(corpus.text_or_empty()), _TIE_BREAK_BITS + 2
    )
    return _compose_key(text_hash, corpus.doc_id())


def _compose_key(text_hash: Column, tie_breaker: Column) -> Column:
    return shiftleft(text_hash, _TIE_BREAK_BITS) + shiftrightunsigned(
        xxhash64(tie_breaker), 64 - _TIE_BREAK_BITS
    )
