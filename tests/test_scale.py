"""Scalability tests that check physical plans and row distribution across partitions."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from tests.datasets import Interaction, time_after, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    count_shuffled_rows,
)
from tillscope.operators.joins import HOT_KEY_ROWS, join_summary, prefilter_by_keys
from tillscope.operators.ordering import rank_all, running_totals
from tillscope.operators.sessions import SESSION_GAP, session_fragments
from tillscope.operators.users import active_user_features
from tillscope.plans import customers, funnels, journeys, revenue, users
from tillscope.plans.catalogue import catalogue
from tillscope.plans.inputs import history
from tillscope.sources.literals import create_literal_df
from tillscope.streaming.carts import resolve_cart_outcomes
from tillscope.streaming.intent import deduplicate_locally


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_shuffles(plan):
    return len(re.findall(r"[:+]- Exchange ", plan))


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows with two hot keys holding 50% and 10% of the rows."""
    row_id = col("id")
    key = when(row_id % 2 == 0, -1).when(row_id % 10 == 1, -2).otherwise(row_id % 1000)
    return spark.range(0, 30_000, 1, 8).withColumn("key", key)


def test_running_totals_span_range_partitions_and_reset_per_group(spark, cluster_plans):
    rng = random.Random(3)
    sizes = {"a": 1, "b": 900, "c": 99}
    groups = {
        name: [rng.randrange(-9, 10) for _ in range(size)]
        for name, size in sizes.items()
    }
    expected = [
        (name, -index, amount, running_total, sum(amounts))
        for name, amounts in groups.items()
        for index, (amount, running_total) in enumerate(
            zip(amounts, accumulate(amounts))
        )
    ]
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    df = create_literal_df(spark, shuffled_rows, "name string, place int, amount int")
    assert_rows_equal(
        running_totals(df, [desc("place")], ["amount"], within=["name"]), expected
    )


def test_ranking_distributes_skewed_sort_key_across_partitions(skewed, cluster_plans):
    ranked_df = rank_all(skewed, ["key", "id"]).checkpoint()
    sorted_rows = ranked_df.orderBy("key", "id").collect()
    assert [row.position for row in sorted_rows] == list(range(1, 30_001))
    assert largest_partition_share(ranked_df) < 0.2


@pytest.mark.parametrize("broadcast_keys", [0, 1, 10_000])
def test_skew_join_matches_plain_join_for_any_broadcast_limit(skewed, broadcast_keys):
    summary_df = skewed.groupBy("key").agg(
        count("*").alias("n"), F.max("id").alias("last")
    )
    joined_df = join_summary(skewed, summary_df, ["key"], "n", 5, broadcast_keys)
    assert_rows_equal(joined_df, skewed.join(summary_df, "key").drop("n"))


def test_skew_join_distributes_hot_key_across_partitions(skewed, cluster_plans):
    summary_df = skewed.groupBy("key").agg(count("*").alias("n"))
    assert largest_partition_share(skewed.join(summary_df, "key")) > 0.5
    assert (
        largest_partition_share(join_summary(skewed, summary_df, ["key"], "n", 100))
        < 0.1
    )


@pytest.mark.parametrize(
    "name", ["ordered_funnel", "direct_buys", "abandoned_carts", "time_to_purchase"]
)
def test_journey_queries_match_sql_for_hot_user_product_key(
    spark, cluster_plans, tmp_path, name
):
    hot_key_offsets = range(HOT_KEY_ROWS + 500)
    events = [
        Interaction(time_after(seconds=-50)),
        *(
            Interaction(time_after(seconds=offset), "purchase")
            for offset in hot_key_offsets
        ),
        *(
            Interaction(time_after(seconds=offset + 300), "cart")
            for offset in hot_key_offsets
        ),
        *(
            Interaction(time_after(hours=hour), "cart", user_id=hour)
            for hour in range(2, 9)
        ),
        Interaction(time_after(hours=5), "purchase", user_id=4),
    ]
    data_dir = write_tables(tmp_path, interactions=events)
    query = catalogue()[name]
    assert_matches_sql(query.run(spark, data_dir), data_dir, query.sql)


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 2_000_000, 4).selectExpr("int(id)")
    filtered_df = prefilter_by_keys(spark.range(2_000_000), keys_df)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 > 0)"
    ).first()
    assert true_positives == 500_000 and false_positives < 0.005 * 1_500_000


def test_inactive_users_are_filtered_before_first_shuffle(
    spark, cluster_plans, medium_dir
):
    events_df = history(spark, medium_dir)
    low_activity_user = (
        events_df.groupBy("user_id").count().where("count = 5").first().user_id
    )
    active_df = active_user_features(
        events_df, events_df.where(col("user_id") == low_activity_user)
    )
    assert count_shuffled_rows(active_df) < 30
    assert_rows_equal(
        active_df.select("user_id", "total_events"), [(low_activity_user, 10)]
    )


def test_cart_outcomes_for_hot_key_are_distributed_across_partitions(
    spark, cluster_plans
):
    events_df = spark.range(86_400).selectExpr(
        "1L AS user_id",
        "1L AS product_id",
        "if(id = 80000, 'purchase', 'cart') AS event_type",
        "TIMESTAMP_NTZ '2024-03-04' + id * INTERVAL 1 SECOND AS event_time",
        "DATE '2024-03-04' AS event_date",
    )
    is_purchase = col("event_type") == "purchase"
    outcomes_df = resolve_cart_outcomes(
        events_df.where(is_purchase), events_df.where(~is_purchase)
    )
    assert largest_partition_share(outcomes_df) < 0.2
    assert_rows_equal(
        outcomes_df.groupBy("outcome").count(),
        [("bought", 80_000), ("abandoned", 6399)],
    )


def test_hot_user_events_are_preaggregated_before_session_sort(spark):
    events_df = spark.range(86_400).selectExpr(
        "1L AS user_id",
        "TIMESTAMP_NTZ '2024-03-04' + id * INTERVAL 1 SECOND AS event_time",
        "'view' AS event_type",
        "1D AS price",
    )
    assert session_fragments(events_df, SESSION_GAP).count() == 48


def test_rows_are_deduplicated_within_partitions_before_shuffle(skewed):
    deduplicated_df = deduplicate_locally(skewed.select("key"))
    assert deduplicated_df.where("key = -1").count() == 8
    assert_rows_equal(deduplicated_df.distinct(), skewed.select("key").distinct())


def test_segmentation_reuses_exchange_for_latest_date(spark, small_dir):
    segments_df = customers.customer_segmentation(spark, small_dir)
    assert re.search(r"ReusedExchange \[\S+, max", get_final_plan(segments_df))


def test_top_brands_uses_predicate_pushdown_and_column_pruning(
    spark, set_conf, small_dir
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    plan = get_final_plan(revenue.top_brands(spark, small_dir))
    assert "EqualTo(event_type,purchase)" in plan and "TakeOrderedAndProject" in plan
    assert "event_time" not in plan and "category_code" not in plan


def test_top_products_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_final_plan(revenue.top_products_per_brand(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_direct_buys_reuses_exchange_for_user_product_aggregates(
    spark, cluster_plans, small_dir
):
    plan = get_final_plan(journeys.direct_buys(spark, small_dir))
    assert re.search(r"ReusedExchange \[user_id\S+, product_id\S+, min", plan)


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (funnels.time_conversion, 1),
        (funnels.activity_summary, 2),
        (users.user_features, 2),
        (users.classification_metrics, 2),
        (journeys.user_sessions, 2),
        (funnels.conversion_cube, 3),
    ],
)
def test_query_has_single_scan_and_bounded_shuffle_count(
    spark, cluster_plans, small_dir, query, most
):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1 and 1 <= count_shuffles(plan) <= most
