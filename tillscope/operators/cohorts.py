"""Weekly cohort retention and segment migration. Weeks run from Monday to Sunday.

Purchases are aggregated to one row per buyer and week before any window function, so window
partition size is bounded by the number of weeks rather than by the buyer's event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillscope.functions.clock import week_start, week_end
from tillscope.functions.labels import customer_segment
from tillscope.functions.money import to_dollars
from tillscope.functions.rates import percent
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.customers import buyer_histories
from tillscope.operators.revenue import aggregate_sales
from tillscope.operators.tallies import revenue, sum_columns
from tillscope.rules import SEGMENTATION, Segmentation
from tillscope.storage.scratch import materialize

# Segment label for users before their first purchase.
NO_SEGMENT = "none"

_TRANSITION_KEYS = ("from_segment", "to_segment")


def cohort_retention(features: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by week of first purchase."""
    weekly_sales = aggregate_sales(
        filter_dated(features), "user_id", week_start(col("event_date")).alias("week")
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    cohort_sales = (
        weekly_sales.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(count("*").alias("buyers"), *sum_columns("revenue_cents"))
    )
    cohort_size = first("buyers").over(
        Window.partitionBy("cohort_week").orderBy("week_offset")
    )
    return cohort_sales.withColumn("cohort_size", cohort_size).select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "buyers",
        percent(col("buyers"), col("cohort_size")).alias("retention_pct"),
        revenue(),
    )


def segment_migration(
    features: DataFrame, rules: Segmentation = SEGMENTATION
) -> DataFrame:
    """Count buyers by previous-week and current segment at the end of each week with activity.

    To avoid replicating buyers into every snapshot, each transition emits +1 at the start of its
    validity interval and -1 at the end. A running sum of these deltas gives the counts in between.
    """
    sunday = week_end(col("event_date")).alias("sunday")
    weekly_history = materialize(buyer_histories(filter_dated(features), sunday))
    deltas = (
        _segment_transitions(weekly_history.where(col("frequency") > 0), rules)
        .groupBy(*_TRANSITION_KEYS, "since", "until")
        .count()
        .unpivot([*_TRANSITION_KEYS, "count"], ["since", "until"], "edge", "sunday")
        .where(isnotnull("sunday"))
        .groupBy(*_TRANSITION_KEYS, "sunday")
        .agg(
            F.sum(when(col("edge") == "since", 1).otherwise(-1) * col("count")).alias(
                "net"
            )
        )
    )
    window = Window.partitionBy(*_TRANSITION_KEYS).orderBy("sunday")
    running_counts = deltas.withColumns(
        {
            "customers": F.sum("net").over(window),
            "next_change": lead("sunday").over(window),
        }
    )
    snapshot_dates = weekly_history.agg(collect_set("sunday")).scalar()

    def is_in_interval(day: Column) -> Column:
        return (day >= col("sunday")) & (
            isnull("next_change") | (day < col("next_change"))
        )

    return (
        running_counts.where(col("customers") > 0)
        .withColumn("snapshots", snapshot_dates)
        .select(
            explode(F.filter("snapshots", is_in_interval)).alias("snapshot_date"),
            *_TRANSITION_KEYS,
            "customers",
        )
    )


def _segment_transitions(weekly_history: DataFrame, rules: Segmentation) -> DataFrame:
    """Return each buyer's transitions, valid on Sundays in ``[since, until)`` (null: open-ended)."""
    user_window = Window.partitionBy("user_id").orderBy("sunday")
    rfm_state = struct(
        "last_date",
        F.sum("frequency").over(user_window).alias("frequency"),
        to_dollars(F.sum("spend_cents").over(user_window)).alias("monetary"),
    )
    weekly_states = weekly_history.withColumn("standing", rfm_state).withColumns(
        {
            "before": lag("standing").over(user_window),
            "next_sunday": lead("sunday").over(user_window),
        }
    )

    def get_segment(as_of_date: Column, state: Column) -> Column:
        recency = datediff(as_of_date, state["last_date"])
        segment = customer_segment(
            recency, state["frequency"], state["monetary"], rules
        )
        return when(state.isNull(), NO_SEGMENT).otherwise(segment)

    # After this many inactive weeks, both the previous and current segment stay at the final one.
    max_idle_weeks = rules.max_recency // 7 + 2
    idle_weeks = col("idle_weeks")
    valid_from = col("since")
    previous_state = when(idle_weeks == 0, col("before")).otherwise(col("standing"))
    valid_to = when(idle_weeks < max_idle_weeks, date_add(valid_from, 7)).otherwise(
        col("next_sunday")
    )
    return (
        weekly_states.withColumn(
            "idle_weeks", explode(sequence(lit(0), lit(max_idle_weeks)))
        )
        .withColumn("since", date_add("sunday", 7 * idle_weeks))
        .where(isnull("next_sunday") | (valid_from < col("next_sunday")))
        .select(
            get_segment(date_sub(valid_from, 7), previous_state).alias("from_segment"),
            get_segment(valid_from, col("standing")).alias("to_segment"),
            valid_from,
            valid_to.alias("until"),
        )
    )
