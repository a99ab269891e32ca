"""Near-duplicate document detection using SimHash (Charikar, 2002) and a binary trie self-join.

Only distinct fingerprints are joined, so exact duplicates share a single leaf. To distribute the
join, fingerprints are split into blocks: two that differ in at most ``k`` bits differ in at most
``k`` blocks. Each combination of matching blocks and their values defines a separate trie. Tasks
traverse these tries and return a spanning forest of the matches instead of every matching pair.

Text is lowercased (A-Z only) and split on ASCII whitespace. Shingles are the space-joined n-grams
of ``shingle_words`` words, or the whole text if it is shorter. A fingerprint bit is set if it is set
in more than half of the shingles' XXH64 hashes. Null text and text without words get fingerprint 0
and are matched like any other. ``component_id`` is the minimum id in the connected component, and
is null only if every id in the component is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    floor,
    lit,
)

from tillscope.llm import corpus
from tillscope.llm.arrays import find_run_offsets
from tillscope.llm.components import EDGE_SCHEMA, label_components
from tillscope.llm.tasks import Batches, Columns, map_partitions, rebatch_by_group
from tillscope.llm.trie_join import BITS, join_tries
from tillscope.operators.joins import join_summary
from tillscope.operators.ordering import running_totals
from tillscope.storage.scratch import Checkpoints, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Larger tries are split into branches of this many leaves, and a task traverses at most two at once.
BRANCH_LEAVES = 16_384

_TARGET_TRIE_LEAVES = 64
_LEAF_BATCH_SIZE = 20_000
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max
_TRIE_KEYS = ("mask", "prefix")
_BRANCH_PAIR_KEYS = (*_TRIE_KEYS, "first", "second")


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    branch_leaves: int = BRANCH_LEAVES,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each document."""
    grouped = group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, branch_leaves
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component, preferring the smallest non-null id."""
    representatives = (
        group_fingerprints(_compute_fingerprints(docs, shingle_words), max_distance)
        .where(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root")
        .agg(F.min("identity").alias("identity"))
    )
    packed = docs.select(corpus.pack_row(), corpus.document_digest().alias("identity"))
    deduplicated = corpus.first_row_per_key(packed, "identity", corpus.tie_breaker())
    return corpus.unpack_row(
        deduplicated.join(representatives, "identity", "left_semi")
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, branch_leaves: int = BRANCH_LEAVES
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``, with no false negatives.

    ``root``, the component's minimum fingerprint, distinguishes components whose ids are all null.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    df = materialize(df)
    with Checkpoints() as checkpoints:
        nodes = checkpoints.keep(
            df.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("first_id"), count("*").alias("copies")
            )
        )
        pair_leaves = _branch_pair_leaves(
            nodes, max_distance, branch_leaves, checkpoints
        )
        sorted_leaves = pair_leaves.repartition(
            *_BRANCH_PAIR_KEYS
        ).sortWithinPartitions(*_BRANCH_PAIR_KEYS, "node")
        edges = map_partitions(
            sorted_leaves, partial(_traverse, max_distance), EDGE_SCHEMA
        )
        labels = label_components(nodes, edges).withColumnRenamed("node", "fingerprint")
    return join_summary(df, labels.drop("first_id"), ["fingerprint"], "copies")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def root_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bitmasks such that fingerprints within ``max_distance`` match under at least one.

    More blocks give more masks but smaller tries. The choice affects only the cost of the join.
    """
    for num_matching in range(1, 5):
        num_blocks = max_distance + num_matching
        if num_fingerprints <= _TARGET_TRIE_LEAVES << (
            BITS * num_matching // num_blocks
        ):
            break
    boundaries = [1 << (BITS * block // num_blocks) for block in range(num_blocks + 1)]
    masks = map(
        sum,
        combinations([high - low for low, high in pairwise(boundaries)], num_matching),
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch["doc_id"], batch["identity"], fingerprints

    texts = docs.select(
        corpus.doc_id(),
        corpus.document_digest().alias("identity"),
        corpus.text_or_empty().cast("binary").alias("text"),
    )
    return map_partitions(
        texts, fingerprint_batches, "doc_id long, identity binary, fingerprint long"
    )


def _branch_pair_leaves(
    nodes: DataFrame, max_distance: int, branch_leaves: int, checkpoints: Checkpoints
) -> DataFrame:
    """Return the leaves of each branch pair to traverse. A small trie is paired with itself."""
    masks = lit(root_masks(nodes.count(), max_distance)).cast("array<long>")
    leaves = nodes.select("node", explode(masks).alias("mask")).withColumn(
        "prefix", col("node").bitwiseAND(col("mask"))
    )
    single_branch_cols = dict.fromkeys(
        ["branch", "first", "second"], lit(0).cast("long")
    )
    skewed_keys = checkpoints.keep(
        leaves.groupBy(*_TRIE_KEYS).count().where(col("count") > branch_leaves)
    )
    if not (num_skewed := skewed_keys.count()):
        return leaves.withColumns(single_branch_cols)

    skewed_keys = corpus.broadcast_if_small(skewed_keys, num_skewed)
    skewed_leaves = leaves.join(skewed_keys, list(_TRIE_KEYS), "left_semi").withColumn(
        "leaves", lit(1)
    )
    branched = checkpoints.keep(
        running_totals(skewed_leaves, ["node"], ["leaves"], _TRIE_KEYS).select(
            *leaves.columns,
            floor((col("running_leaves") - 1) / branch_leaves).alias("branch"),
        )
    )
    split_tries = branched.join(
        _branch_pairs(branched, max_distance), [*_TRIE_KEYS, "branch"]
    )
    unsplit_tries = leaves.join(skewed_keys, list(_TRIE_KEYS), "left_anti").withColumns(
        single_branch_cols
    )
    return unsplit_tries.unionByName(split_tries)


def _branch_pairs(branched: DataFrame, max_distance: int) -> DataFrame:
    """Pair branches, pruning pairs whose constant bits already differ by over ``max_distance``."""
    branches = branched.groupBy(*_TRIE_KEYS, "branch").agg(
        bit_and("node").alias("ones"), bitwise_not(bit_or("node")).alias("zeros")
    )
    a_only = col("a.ones").bitwiseAND(col("b.zeros"))
    b_only = col("b.ones").bitwiseAND(col("a.zeros"))
    first = col("a.branch")
    second = col("b.branch")
    return (
        branches.alias("a")
        .join(branches.alias("b"), list(_TRIE_KEYS))
        .where(
            (first <= second) & (bit_count(a_only.bitwiseOR(b_only)) <= max_distance)
        )
        .select(*_TRIE_KEYS, first.alias("first"), second.alias("second"))
        .withColumn("branch", explode(array_distinct(array("first", "second"))))
    )


def _traverse(max_distance: int, batches: Batches) -> Iterator[Columns]:
    for table in rebatch_by_group(batches, _BRANCH_PAIR_KEYS, _LEAF_BATCH_SIZE):
        nodes = table["node"].to_numpy()
        keys = [table[name].to_numpy() for name in _BRANCH_PAIR_KEYS]
        pair_offsets = find_run_offsets(*keys)
        branch_offsets = find_run_offsets(*keys, table["branch"].to_numpy())
        idx = np.searchsorted(branch_offsets, pair_offsets)
        pairs = [
            pair_offsets[:-1],
            branch_offsets[idx[:-1] + 1],
            branch_offsets[idx[1:] - 1],
            pair_offsets[1:],
        ]
        # Flip the sign bit so Spark's signed order becomes unsigned order. Distances are unchanged.
        leaves = nodes.view(np.uint64) ^ np.uint64(1 << (BITS - 1))
        roots = nodes[join_tries(leaves, np.array(pairs), max_distance)]
        yield nodes[nodes != roots], roots[nodes != roots]
