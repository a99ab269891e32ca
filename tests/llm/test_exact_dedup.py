import hashlib
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit, sha2

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillscope.llm import queries
from tillscope.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    summarise,
)


def make_skewed_texts():
    texts = ["hot"] * 400 + ["warm"] * 150 + [f"text {n % 500}" for n in range(650)]
    return random.Random(0).sample(texts, len(texts))


def brute_force_dedup(rows):
    marked_rows = []
    for text in {text or "" for _, text in rows}:
        ids = [doc_id for doc_id, row_text in rows if (row_text or "") == text]
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        marked_rows += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return marked_rows


def test_frequency_summary_respects_size_and_error_bounds():
    texts = make_skewed_texts()
    ((digests, estimates),) = summarise(
        9, iter(pa.table({"digest": texts}).to_batches(50))
    )
    summary = dict(zip(digests, estimates))
    assert len(summary) <= 9
    for text, count in Counter(texts).items():
        assert count - len(texts) / 10 <= summary.get(text, 0) <= count


def test_only_verified_heavy_hitters_are_broadcast(spark):
    texts = make_skewed_texts()
    digests_df = make_documents_df(spark, list(enumerate(texts)), 5).select(
        col("text").alias("digest"), col("doc_id").alias("claim")
    )
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    assert_rows_equal(
        find_heavy_hitters(digests_df, 9),
        [("hot", 400, max_ids["hot"]), ("warm", 150, max_ids["warm"])],
    )


@pytest.mark.parametrize("counters", [1, 9, 10_000])
def test_both_dedup_paths_keep_largest_id_for_edge_case_rows(
    spark, cluster_plans, counters
):
    rows = [
        *make_edge_case_rows(),
        *enumerate(make_skewed_texts()),
        (5000, "hot"),
        (5000, "hot"),
        (None, "hot"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = brute_force_dedup(rows)
    assert_rows_equal(mark_exact_duplicates(docs, counters), expected)

    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select(
            "doc_id", sha2(coalesce("text", lit("")), 256), "digest"
        ),
        [
            (doc_id, digest, "my digest")
            for doc_id, _, _, is_kept, digest in expected
            if is_kept
        ],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        mark_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )


def test_query_matches_reference_sql(spark, medium_dir):
    table = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    expected = table.query("documents", queries.EXACT_COPIES_SQL)
    result_df = queries.exact_copies(spark, medium_dir)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
