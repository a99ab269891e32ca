import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    find_connected_components,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    min_non_null,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillscope.llm import queries
from tillscope.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    mark_near_duplicates,
    root_masks,
)
from tillscope.llm.trie_join import join_tries


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    return find_connected_components(len(fingerprints), np.argwhere(adjacency).tolist())


def make_clustered_fingerprints(seed, count):
    """Generate random fingerprints, chains of variants a few bits apart, and one dense cluster."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63] + [
        rng.getrandbits(64) for _ in range(count // 3)
    ]
    while len(fingerprints) < count:
        chain_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        cluster_mask = sum(
            1 << bit for bit in rng.sample(range(40, 64), rng.randint(0, 8))
        )
        fingerprints += [
            rng.choice(fingerprints) ^ chain_mask,
            fingerprints[3] ^ cluster_mask,
        ]
    return fingerprints


@pytest.mark.parametrize("budget", [0, 1, 4, 6])
def test_trie_self_join_matches_brute_force(budget):
    leaves = np.unique(np.array(make_clustered_fingerprints(budget, 3000), np.uint64))
    roots = join_tries(
        leaves, np.array([[0], [len(leaves)], [0], [len(leaves)]]), budget
    )
    assert roots.tolist() == list(map(min, brute_force_components(leaves, budget)))


@pytest.mark.parametrize("fingerprints", [10**3, 10**7, 10**9, 10**11])
def test_similar_fingerprints_share_a_trie_root_at_every_corpus_size(fingerprints):
    masks = root_masks(fingerprints, 4)
    for flipped_bits in combinations(range(0, 64, 3), 4):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize("branch_leaves", [16, 100_000])
def test_splitting_large_tries_preserves_connected_components(
    spark, cluster_plans, branch_leaves
):
    fingerprints = make_clustered_fingerprints(1, 1500)
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(fingerprints)), "fingerprint": signed})
    )
    grouped_df = group_fingerprints(fingerprints_df, 4, branch_leaves).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        grouped_df, enumerate(map(min, brute_force_components(fingerprints)))
    )


def test_edge_case_rows_are_deduplicated_to_one_row_per_component(spark):
    long_text = generate_text(8, 3000)
    rows = [
        *make_edge_case_rows(),
        (21, long_text),
        (20, long_text.upper() + " end"),
        (None, generate_text(3, 60)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    fingerprints = [plain_simhash(text) for _, text in rows]
    components = brute_force_components(fingerprints)
    labels = [
        min_non_null(rows[member][0] for member in component)
        for component in components
    ]
    assert labels[-3:] == [20, 20, None]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    assert_rows_equal(
        mark_near_duplicates(docs_df),
        zip([doc_id for doc_id, _ in rows], signed, labels),
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (labels[i], "my identity")
        for i, component in enumerate(components)
        if i == min(component)
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "identity"), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        mark_near_duplicates(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )


def test_query_matches_brute_force(spark, small_dir):
    doc_ids, texts = zip(*read_sample_rows(small_dir))
    fingerprints = list(map(plain_simhash, texts))
    expected = [
        (doc_id, f"{fingerprint:016x}", min(doc_ids[member] for member in component))
        for doc_id, fingerprint, component in zip(
            doc_ids, fingerprints, brute_force_components(fingerprints)
        )
    ]
    assert_rows_equal(queries.near_copies(spark, small_dir), expected)
