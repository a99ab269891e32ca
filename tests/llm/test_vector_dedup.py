import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    find_connected_components,
    min_non_null,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillscope.llm import queries
from tillscope.llm.pivot_index import WHOLE_LIST, PivotIndex
from tillscope.llm.vector_dedup import estimate_recall, mark_similar_vectors


def make_embeddings_df(spark, rows, num_partitions=3):
    ids, vectors = zip(*rows) if rows else ([], [])
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).repartition(num_partitions)


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_dedup(vectors):
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    components = find_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (
            n,
            int(adjacency[n].sum()) - 1,
            min_non_null(component),
            n == min_non_null(component),
        )
        for n, component in enumerate(components)
    ]


@pytest.mark.parametrize("length", [16, 64, 384])
def test_high_recall_near_threshold_without_false_positives(spark, length):
    rng = np.random.default_rng(length)
    originals = l2_normalise(rng.normal(size=(3000, length)))
    above_threshold = make_vectors_at_cosine(
        originals[:1000], rng.uniform(0.950001, 0.952, 1000), rng
    )
    below_threshold = make_vectors_at_cosine(
        originals[1000:2000], rng.uniform(0.948, 0.949999, 1000), rng
    )
    vectors = np.vstack([originals, above_threshold, below_threshold])
    embeddings_df = make_embeddings_df(
        spark, list(enumerate(vectors * rng.uniform(0.1, 9, (5000, 1))))
    )
    marked_df = mark_similar_vectors(embeddings_df)

    actual_links = np.array([row.n_links for row in sorted(marked_df.collect())])
    expected_links = np.array([row[1] for row in brute_force_dedup(vectors)])
    assert (actual_links <= expected_links).all()
    assert actual_links.sum() / expected_links.sum() >= 0.97
    assert (
        estimate_recall(embeddings_df, marked_df, probes=5000)
        == actual_links.sum() / expected_links.sum()
    )


def test_dense_cluster_link_counts_are_exact_with_small_blocks(spark, cluster_plans):
    rng = np.random.default_rng(0)
    originals = l2_normalise(rng.normal(size=(600, 32)))
    centre = originals[:1].repeat(300, axis=0)
    core_cosines = rng.uniform(0.993, 1, 260)
    border_cosines = rng.uniform(0.97, 0.985, 40)
    dense_cluster = make_vectors_at_cosine(
        centre, np.append(core_cosines, border_cosines), rng
    )
    vectors = np.vstack(
        [originals, dense_cluster, dense_cluster[:20], dense_cluster[-5:]]
    )
    marked_df = mark_similar_vectors(
        make_embeddings_df(spark, list(enumerate(vectors))), PivotIndex(block_size=16)
    )
    assert_rows_equal(marked_df, brute_force_dedup(vectors))


def test_long_inverted_lists_are_compared_exhaustively(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalise(rng.normal(size=(1300, 8)))
    vectors = np.vstack(
        [originals, make_vectors_at_cosine(originals, rng.uniform(0.9, 1, 1300), rng)]
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    assert_rows_equal(
        mark_similar_vectors(embeddings_df, PivotIndex(max_pivots=3)),
        brute_force_dedup(vectors),
    )


def test_splitting_long_inverted_lists_by_secondary_pivot_preserves_links(spark):
    unsplit_calls, split_calls = (spark.sparkContext.accumulator(0) for _ in range(2))

    class CountingPivotIndex(PivotIndex):
        def linked(self, left, right, pivot, secondary_pivot):
            (unsplit_calls if secondary_pivot == WHOLE_LIST else split_calls).add(1)
            return super().linked(left, right, pivot, secondary_pivot)

    rng = np.random.default_rng(2)
    originals = l2_normalise(rng.normal(size=(1200, 32)))
    neighbours = make_vectors_at_cosine(originals, rng.uniform(0.94, 1, 1200), rng)
    dense_cluster = make_vectors_at_cosine(
        originals[:1].repeat(400, axis=0), rng.uniform(0.97, 0.99, 400), rng
    )
    embeddings_df = make_embeddings_df(
        spark, list(enumerate(np.vstack([originals, neighbours, dense_cluster])))
    )
    expected = mark_similar_vectors(
        embeddings_df, PivotIndex(lists=2, max_pivots=24)
    ).collect()
    assert sum(row.n_links > 0 for row in expected) > 2000
    marked_df = mark_similar_vectors(
        embeddings_df, CountingPivotIndex(lists=2, max_pivots=24, block_size=50)
    )
    assert_rows_equal(marked_df, expected)
    assert unsplit_calls.value and split_calls.value


def test_invalid_vectors_have_no_links_and_null_or_duplicate_ids_link_normally(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [0.0, 0.0],
        None,
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 1e299]),
        (11, [1e-300, 1.1e-301]),
        (12, [1.0, 0.1, 0.0]),
        (13, [-1.0, 0.0]),
        (13, [-1.0, -0.0]),
        (None, [-1.0, 0.01]),
        (None, [0.0, 1.0]),
        (14, [2.0, 0.2, 0.01]),
    ]
    assert_rows_equal(
        mark_similar_vectors(with_conflicting_columns(make_embeddings_df(spark, rows))),
        [
            *((n, 0, n, True) for n in range(len(invalid_vectors))),
            (10, 1, 10, True),
            (11, 1, 10, False),
            (12, 1, 12, True),
            (13, 2, 13, True),
            (13, 2, 13, True),
            (None, 2, 13, False),
            (None, 0, None, True),
            (14, 1, 12, False),
        ],
    )


def test_handles_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    marked_df = mark_similar_vectors(empty_df)
    assert marked_df.count() == 0 and estimate_recall(empty_df, marked_df) == 1


def test_query_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert_rows_equal(
        queries.similar_vectors(spark, medium_dir), brute_force_dedup(vectors)
    )
