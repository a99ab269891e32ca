from pyspark.sql.functions import spark_partition_id

from tests.datasets import Interaction, time_after
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_interactions_df,
    count_shuffled_rows,
)
from tillscope.operators.cleaning import duplicate_row_stats
from tillscope.operators.copies import deduplicate_with_counts


def test_duplicate_row_stats_skips_map_side_aggregation(spark):
    df = make_interactions_df(
        spark, [Interaction(time_after(seconds=second // 2)) for second in range(20)]
    )
    scan_stage = get_final_plan(duplicate_row_stats(df)).rpartition("Exchange")[2]
    assert "Scan" in scan_stage and "Aggregate" not in scan_stage


def test_partition_size_stays_bounded_as_input_grows(spark):
    for row_count in (20_000, 60_000):
        deduplicated_df = deduplicate_with_counts(
            spark.range(0, row_count, 1, 2), task_rows=1_000
        )
        partition_sizes = dict(
            deduplicated_df.groupBy(spark_partition_id()).count().collect()
        ).values()
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 1_300


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "if(id < 500, id DIV 5, NULL) AS key",
        "array(0D, -0D, double('NaN'), NULL)[id % 4] AS price",
    )
    deduplicated_df = deduplicate_with_counts(df, task_rows=1_000)
    assert count_shuffled_rows(deduplicated_df) < 600
    assert_rows_equal(deduplicated_df, df.groupBy("key", "price").count())
