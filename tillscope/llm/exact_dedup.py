"""Exact deduplication that keeps the most duplicated texts (heavy hitters) out of the shuffle.

Misra-Gries summaries (Misra and Gries, 1982; merged as in Agarwal et al., 2012) identify candidate
digests. An exact count verifies them and selects the row to keep for each. The result is broadcast,
so their duplicates are resolved map-side. Every other digest accounts for at most ``1 / counters``
of the rows and goes through a regular shuffle.

Only identical texts are duplicates; a null text equals the empty string. The row with the largest
``doc_id`` is kept. Null ids rank last, and exactly one row is kept in a tie.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    monotonically_increasing_id,
    sha2,
    struct,
)

from tillscope.llm import corpus
from tillscope.llm.tasks import Batches, Columns, map_partitions
from tillscope.storage.scratch import Checkpoints, materialize

# Size of a Misra-Gries summary, which also caps the number of broadcast rows.
HEAVY_HITTER_COUNTERS = 10_000


def mark_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    ``digest`` is the hex SHA-256 of the text, and ``keep_id`` is the id of the retained row.
    """
    digests = materialize(_hash_documents(docs))
    heavy_hitters = find_heavy_hitters(digests, counters)
    frequent = digests.join(broadcast(heavy_hitters), "digest")
    window = Window.partitionBy("digest")
    infrequent = digests.join(
        broadcast(heavy_hitters), "digest", "left_anti"
    ).withColumns(
        {"group_size": count("*").over(window), "winner": F.max("claim").over(window)}
    )
    return infrequent.unionByName(frequent).select(
        "claim.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.serial") == col("winner.serial")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Deduplicate by text, returning the retained rows unchanged with all their columns."""
    with Checkpoints() as checkpoints:
        heavy_hitters = find_heavy_hitters(
            checkpoints.keep(_hash_documents(docs)), counters
        )
    candidates = (
        docs.select(corpus.pack_row(), corpus.doc_id(), _text_digest())
        .join(broadcast(heavy_hitters), "digest", "left")
        .where(col("winner").isNull() | col("doc_id").eqNullSafe(col("winner.doc_id")))
    )
    order_by = (desc_nulls_last("doc_id"), corpus.tie_breaker())
    return corpus.unpack_row(corpus.first_row_per_key(candidates, "digest", *order_by))


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return every duplicated ``digest`` found in more than ``1 / (counters + 1)`` of the rows.

    There are at most ``counters`` results, each with its exact ``group_size`` and its maximum
    ``claim`` as ``winner``.
    """
    if counters < 1:
        raise ValueError("a summary needs at least one counter")
    summaries = map_partitions(
        digests.select("digest"),
        partial(summarise, counters),
        "digest string, estimate long",
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("estimate").alias("estimate"))
        .orderBy(desc("estimate"), "digest")
        .limit(counters)
    )
    return materialize(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.max("claim").alias("winner"))
        .where(col("group_size") > max(digests.count() // (counters + 1), 1))
    )


def summarise(counters: int, batches: Batches) -> Iterator[Columns]:
    """Build a Misra-Gries summary, which undercounts by at most ``1 / (counters + 1)`` of the rows."""
    counts = Counter()
    for batch in batches:
        counts.update(batch["digest"].to_pylist())
        if len(counts) > counters:
            decrement = heapq.nlargest(counters + 1, counts.values())[-1]
            counts = Counter(
                {digest: n - decrement for digest, n in counts.items() if n > decrement}
            )
    yield list(counts), list(counts.values())


def _hash_documents(docs: DataFrame) -> DataFrame:
    row_key = struct(corpus.doc_id(), monotonically_increasing_id().alias("serial"))
    return docs.select(_text_digest(), row_key.alias("claim"))


def _text_digest() -> Column:
    return sha2(corpus.text_or_empty(), 256).alias("digest")
