import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan
from tillscope.llm import queries
from tillscope.llm.sharding import shard_documents, write_shards


def validate_and_measure_shards(sharded_df):
    """Assert that slots are contiguous from 0 and return each shard's size in bytes."""
    rows_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot", "size").collect():
        rows_by_shard[row.shard].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return {
        shard: sum(row.size for row in rows) for shard, rows in rows_by_shard.items()
    }


@pytest.fixture(scope="module")
def skewed():
    return [
        (n, generate_text(0 if n % 3 == 0 else n, 40 if n % 3 == 0 else n % 50))
        for n in range(6000)
    ]


def test_shard_sizes_stay_within_tolerance_on_skewed_input(spark, skewed):
    sizes = validate_and_measure_shards(
        shard_documents(make_documents_df(spark, skewed), 7, 0.002, range_bytes=30_000)
    )
    assert sorted(sizes) == list(range(7))
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 7] * 7, rel=0.004
    )


@pytest.mark.parametrize("ids", [[None], [5], [None, 5, 6, 7]])
def test_duplicate_rows_are_distributed_across_shards_and_partitions(spark, ids):
    duplicate_rows = [(doc_id, generate_text(0, 25)) for doc_id in ids] * (
        2000 // len(ids)
    )
    rows = [*duplicate_rows, *((n, generate_text(n, n % 50)) for n in range(10, 4010))]
    sharded_df = shard_documents(
        make_documents_df(spark, rows), 7, 0.003, range_bytes=30_000
    )
    sizes = list(validate_and_measure_shards(sharded_df).values())
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.006)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    partition_sizes_df = sharded_df.groupBy(spark_partition_id()).agg(
        F.sum("size").alias("size")
    )
    assert (
        max(partition.size for partition in partition_sizes_df.collect()) < 1.5 * 30_000
    )


def test_duplicate_texts_share_a_shard_when_tolerance_allows(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n % 1000, 10)) for n in range(3000)]
    )
    assert (
        shard_documents(docs_df, 4, 0.01).select("text", "shard").distinct().count()
        == 1000
    )


def test_shard_assignment_is_independent_of_input_partitioning(spark, skewed):
    single_partition_df, multi_partition_df = (
        shard_documents(make_documents_df(spark, skewed, num_partitions), 4).select(
            "doc_id", "shard", "slot"
        )
        for num_partitions in (1, 7)
    )
    assert_rows_equal(single_partition_df, multi_partition_df)


def test_edge_case_rows_are_assigned_slots_and_preserve_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    sharded_df = shard_documents(docs_df, 8)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert set(validate_and_measure_shards(sharded_df)) <= set(range(8))
    expected = [
        (*row, len((row[1] or "").encode()) + 1, "my key")
        for row in make_edge_case_rows()
    ]
    assert_rows_equal(sharded_df.select("doc_id", "text", "size", "key"), expected)


def test_handles_empty_input_and_single_shard(spark):
    assert shard_documents(make_documents_df(spark, []), 8).count() == 0
    assert validate_and_measure_shards(
        shard_documents(make_documents_df(spark, [(1, "ab"), (2, None)]), 1)
    ) == {0: 4}


def test_write_shards_round_trips_through_parquet(spark, skewed, tmp_path):
    sharded_df = shard_documents(make_documents_df(spark, skewed[:500]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns),
        sharded_df,
    )


def test_query_shuffles_once_without_python_udfs(spark, medium_dir):
    result_df = queries.balanced_shards(spark, medium_dir)
    encoded = [(doc_id, text.encode()) for doc_id, text in read_sample_rows(medium_dir)]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows_equal(result_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = validate_and_measure_shards(result_df).values()
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)
    plan = get_final_plan(result_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
