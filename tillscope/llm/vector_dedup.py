"""Near-duplicate embedding detection using a pivot-permutation index, verified by cosine similarity.

Identical vectors are indexed once. Each posting list is processed by one task. Long lists are split
into blocks whose pairs are distributed across tasks, so no list is truncated. The number of block
pairs is quadratic in list length, so very long lists are first partitioned by a secondary pivot,
which yields the same links.

Tasks return link counts and a spanning forest instead of every matching pair. Vectors within one
pivot's ball are known to match and are counted without being compared, which keeps the cost linear
for large clusters of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillscope.llm.components import label_components, union_sets
from tillscope.llm.pivot_index import NO_BALL, WHOLE_LIST, PivotIndex, to_unit_vectors
from tillscope.llm.tasks import Batches, Columns, map_groups, map_partitions
from tillscope.operators.joins import join_summary
from tillscope.storage.scratch import Checkpoints

# Two hash columns that form a composite key for each distinct vector.
_VECTOR_KEYS = ("draw", "check")

_POSTING_LIST_KEYS = ("pivot", "further")

# Limit the values per block for high-dimensional vectors, and the rows compared in one matrix.
_BLOCK_VALUES = 1 << 23
_ROW_BATCH_SIZE = 1024

# A smaller block would cost more to transfer to the Python worker than to compare.
_MIN_DENSE_BLOCK_SIZE = 128


def mark_similar_vectors(
    embeddings: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Compute ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    ``n_links`` is the number of other rows it matches directly, ``component_id`` is the minimum id
    in its connected component, and ``kept`` is true if that is the row's own id. Pairs below the
    threshold never match, but pairs above it may be missed; see :func:`estimate_recall`.

    Null, empty and zero vectors, and vectors with a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Duplicate rows match each other and get the same
    result. A row with a null id is matched normally, and is kept if all ids in its component are null.
    """
    keyed = _with_hash_keys(embeddings)
    valid_vectors = keyed.where(_is_valid_vector())
    with Checkpoints() as checkpoints:
        nodes = _build_nodes(valid_vectors, index, checkpoints)
        batch_matches = [
            checkpoints.keep(batch)
            for batch in _compare_in_batches(nodes, index, checkpoints)
        ]
        matches = reduce(DataFrame.unionByName, batch_matches, _ball_links(nodes))
        link_counts = (
            nodes.select("node", "first_id", "copies", *_VECTOR_KEYS)
            .join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        )
        edges = matches.where(col("node") != col("root")).drop("links")
        labels = label_components(link_counts, edges).select(
            *_VECTOR_KEYS, "copies", "n_links", "component_id"
        )

    singletons = keyed.where(~_is_valid_vector()).select(
        "vec_id",
        lit(0).cast("long").alias("n_links"),
        col("vec_id").alias("component_id"),
    )
    labeled = join_summary(
        valid_vectors.drop("vector"), labels, _VECTOR_KEYS, "copies"
    ).select(*singletons.columns)
    return labeled.union(singletons).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def estimate_recall(
    embeddings: DataFrame,
    marked: DataFrame,
    threshold: float = 0.95,
    probes: int = 2000,
) -> float:
    """Estimate the link recall of ``marked`` by brute force on a sample of at most ``probes`` rows.

    Each sampled row is compared with all others. Ids must be unique. Returns 1 if no true links exist.
    """
    valid_vectors = _with_hash_keys(embeddings).where(_is_valid_vector())
    hashed = valid_vectors.withColumn("draw", xxhash64("vec_id"))
    sample = (
        _sample_by_hash(hashed, valid_vectors.count(), probes)
        .join(marked, "vec_id")
        .toArrow()
    )
    sample_bc = embeddings.sparkSession.sparkContext.broadcast(
        dict(_group_by_dimension(sample["vector"]))
    )

    def count_matches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                for dim, vectors in _group_by_dimension(
                    batch["vector"].slice(start, _ROW_BATCH_SIZE)
                ):
                    if dim in sample_bc.value:
                        yield (
                            [
                                np.count_nonzero(
                                    vectors @ sample_bc.value[dim].T >= threshold
                                )
                            ],
                        )

    total_matches = map_partitions(
        valid_vectors.select("vector"), count_matches, "pairs long"
    ).agg(F.sum("pairs"))
    true_links = (total_matches.first()[0] or 0) - sample.num_rows
    return pc.sum(sample["n_links"]).as_py() / true_links if true_links else 1.0


def _with_hash_keys(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").alias("vector"),
        *(xxhash64(lit(name), "embedding").alias(name) for name in _VECTOR_KEYS),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists("vector", lambda value: value != 0), lit(False))


def _sample_by_hash(df: DataFrame, num_rows: int, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` lowest-hash rows, prefiltering so each task does not emit that many."""
    fraction = (2 * sample_size + 50) / max(num_rows, 1)
    return (
        df.where(col("draw") / 2.0**64 + 0.5 < fraction)
        .orderBy("draw")
        .limit(sample_size)
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        yield dim, to_unit_vectors(vectors.filter(dims == dim), dim)


def _build_nodes(
    valid_vectors: DataFrame, index: PivotIndex, checkpoints: Checkpoints
) -> DataFrame:
    """Build one ``node`` per distinct vector, with its ``copies``, nearest ``pivots`` and ``ball``."""
    distinct_vectors = checkpoints.keep(
        valid_vectors.groupBy("vector", *_VECTOR_KEYS)
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    num_vectors = distinct_vectors.count()
    sample = (
        _sample_by_hash(distinct_vectors, num_vectors, index.sample_size(num_vectors))
        .select("vector")
        .toArrow()
    )
    pivots_bc = valid_vectors.sparkSession.sparkContext.broadcast(
        index.choose_pivots(sample["vector"])
    )

    def assign_pivots(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, *index.describe(batch["vector"], pivots_bc.value)

    input_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in distinct_vectors.dtypes
    )
    nodes = checkpoints.keep(
        map_partitions(
            distinct_vectors,
            assign_pivots,
            f"{input_schema}, pivots array<int>, ball int",
        )
    )
    checkpoints.release(distinct_vectors)
    return nodes


def _compare_in_batches(
    nodes: DataFrame, index: PivotIndex, checkpoints: Checkpoints
) -> Iterator[DataFrame]:
    """Yield posting list matches in batches that shuffle about two rows per vector, to limit disk use."""
    postings = nodes.withColumn("further", lit(WHOLE_LIST)).withColumn(
        "pivot", explode(F.slice("pivots", 1, index.lists))
    )
    # There is one layout per pivot, so ``max_pivots`` bounds the size of every layout broadcast.
    layouts = checkpoints.keep(_plan_block_layouts(postings, index.block_size))
    num_vectors = nodes.count()

    oversized = layouts.where(col("loose") >= index.leading)
    if not oversized.isEmpty():
        secondary_pivots = array_remove(
            F.slice("pivots", 1, index.leading), col("pivot")
        )
        subpostings = postings.join(
            broadcast(oversized), "pivot", "left_semi"
        ).withColumn("further", explode(secondary_pivots))
        sublayouts = checkpoints.keep(
            _plan_block_layouts(subpostings, index.block_size)
        )
        split_pivots = broadcast(
            checkpoints.keep(_pivots_to_split(oversized, sublayouts))
        )
        layouts = layouts.join(split_pivots, "pivot", "left_anti")
        # There may be too many sublists to broadcast. Their join adds a shuffle, so halve the batch size.
        for batch in _batch_posting_lists(
            sublayouts.join(split_pivots, "pivot"), num_vectors
        ):
            yield _compare_posting_lists(
                join_summary(subpostings, batch, _POSTING_LIST_KEYS, "tile_rows"), index
            )
    for batch in _batch_posting_lists(layouts, 2 * num_vectors):
        yield _compare_posting_lists(
            postings.join(broadcast(batch), list(_POSTING_LIST_KEYS)), index
        )


def _pivots_to_split(layouts: DataFrame, sublayouts: DataFrame) -> DataFrame:
    """Return the pivots whose sublists shuffle fewer rows than the unsplit posting list.

    Splitting is not always cheaper, because near-duplicates land together in each of their sublists.
    """
    split_costs = sublayouts.groupBy("pivot").agg(
        F.sum("tile_rows").alias("divided_rows")
    )
    is_cheaper = col("divided_rows") < col("tile_rows")
    return layouts.join(split_costs, "pivot").where(is_cheaper).select("pivot")


def _batch_posting_lists(layouts: DataFrame, rows_per_batch: int) -> list[DataFrame]:
    """Hash-partition posting lists into one or more batches of about ``rows_per_batch`` tile rows."""
    total_rows = layouts.agg(F.sum("tile_rows")).first()[0]
    num_batches = -(-total_rows // rows_per_batch) if total_rows else 1
    return [
        layouts.where(pmod(xxhash64(*_POSTING_LIST_KEYS), lit(num_batches)) == n)
        for n in range(num_batches)
    ]


def _plan_block_layouts(postings: DataFrame, block_size: int) -> DataFrame:
    """Compute each posting list's ``loose`` and ``dense`` block counts and its ``tile_rows``.

    Dense blocks hold the vectors of a ball that dominates the list, and are compared with loose
    blocks but not with each other. Both kinds are similar in size, so a cluster of near-duplicates
    is distributed across tasks as evenly as the other vectors.
    """
    ball_stats = when(col("ball") != NO_BALL, struct("count", "ball"))
    block_capacity = least(lit(block_size), ceil(_BLOCK_VALUES / F.max("length")))
    has_dense_ball = F.max(ball_stats)["count"] > least(
        F.sum("count") / 2, block_capacity
    )
    list_stats = (
        postings.groupBy(*_POSTING_LIST_KEYS, "ball")
        .agg(count("*").alias("count"), F.max(size("vector")).alias("length"))
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(
            F.sum("count").alias("count"),
            when(has_dense_ball, F.max(ball_stats)).alias("crowd"),
            block_capacity.alias("room"),
        )
    )
    dense_rows = zeroifnull("crowd.count")
    loose_rows = col("count") - dense_rows
    loose_blocks = ceil(loose_rows / col("room"))
    min_block_size = least("room", lit(_MIN_DENSE_BLOCK_SIZE))
    dense_blocks = ceil(
        dense_rows / greatest(try_divide(loose_rows, loose_blocks), min_block_size)
    )
    return list_stats.where((loose_rows > 0) & (col("count") > 1)).select(
        *_POSTING_LIST_KEYS,
        col("crowd.ball").alias("dense_ball"),
        loose_blocks.alias("loose"),
        dense_blocks.alias("dense"),
        (col("count") * loose_blocks + loose_rows * dense_blocks).alias("tile_rows"),
    )


def _compare_posting_lists(postings: DataFrame, index: PivotIndex) -> DataFrame:
    """Compare postings, already joined to their layouts, in tiles: block pairs ``(first, second)``."""
    loose_blocks = col("loose")
    dense_blocks = col("dense")
    is_dense = col("ball") == col("dense_ball")
    block = when(is_dense, loose_blocks + pmod("check", dense_blocks)).otherwise(
        pmod("check", loose_blocks)
    )
    num_partners = when(is_dense, loose_blocks).otherwise(loose_blocks + dense_blocks)
    tiles = (
        postings.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            *(
                "node",
                "copies",
                "vector",
                "pivots",
                "ball",
                "block",
                *_POSTING_LIST_KEYS,
            ),
            least("block", "partner").alias("first"),
            greatest("block", "partner").alias("second"),
            size("vector").alias("length"),
        )
    )
    tile = [*_POSTING_LIST_KEYS, "first", "second", "length"]
    return map_groups(
        tiles, tile, partial(_compare_tile, index), "node long, root long, links long"
    )


def _compare_tile(index: PivotIndex, tile: pa.Table) -> Iterator[Columns]:
    """Yield the node, local root and matching row count of each vector with a match in the tile."""
    pivot, secondary_pivot, first, second = (
        tile[name][0].as_py() for name in (*_POSTING_LIST_KEYS, "first", "second")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left_batches, right_batches = (
        [
            rows[start : start + _ROW_BATCH_SIZE]
            for start in range(0, len(rows), _ROW_BATCH_SIZE)
        ]
        for rows in (np.flatnonzero(blocks == first), np.flatnonzero(blocks == second))
    )
    link_counts = np.zeros_like(copies)
    roots = np.arange(len(nodes))
    pairs = (
        combinations_with_replacement(left_batches, 2)
        if first == second
        else product(left_batches, right_batches)
    )
    for left, right in pairs:
        adjacency = index.linked(
            tile.take(left), tile.take(right), pivot, secondary_pivot
        )
        adjacency = np.triu(adjacency, 1) if left is right else adjacency
        link_counts[left] += np.einsum("ij,j->i", adjacency, copies[right])
        link_counts[right] += np.einsum("ij,i->j", adjacency, copies[left])
        rows, columns = np.nonzero(adjacency & (roots[left, None] != roots[right]))
        union_sets(roots, left[rows], right[columns])
    yield nodes[link_counts > 0], nodes[roots[link_counts > 0]], link_counts[
        link_counts > 0
    ]


def _ball_links(nodes: DataFrame) -> DataFrame:
    """Return the links within each ball. There is at most one ball per pivot, so the broadcast is small."""
    members = nodes.where(col("ball") != NO_BALL)
    balls = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return members.join(broadcast(balls), "ball").select("node", "root", link_count)
