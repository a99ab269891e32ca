"""Sessionize each user's events by inactivity gap.

A per-user window over raw events would send a shared account's entire history to one task. To avoid
that skew, events are pre-aggregated into tumbling windows as long as the gap. Such a window cannot
span two sessions, and with the default gap a user has at most 48 per day regardless of traffic.
Only these fragments are sorted and merged.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    mean,
    window,
)

from tillscope.functions.clock import whole_seconds_between
from tillscope.functions.labels import day_part
from tillscope.functions.money import mean_dollars, to_cents
from tillscope.functions.rates import percent
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.tallies import (
    FUNNEL_COUNTS,
    MEASURES,
    measure_aggregates,
    revenue,
    sum_columns,
)
from tillscope.rules import DAY_PARTS, DayParts

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)


def user_sessions(features: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, with its start and end time, funnel counts and revenue."""
    return format_sessions(merge_sessions(session_fragments(features, gap), gap))


def visit_conversion(sessions: DataFrame, day_parts: DayParts = DAY_PARTS) -> DataFrame:
    """Summarize :func:`user_sessions` outcomes by starting time of day. A bounce has one event.

    Each session counts once, so a few long ones cannot skew the result as in an event-level ratio.
    """
    converted_count = count_if(col("purchases") > 0)
    duration_seconds = whole_seconds_between(col("session_start"), col("session_end"))
    return sessions.groupBy(
        day_part(hour("session_start"), day_parts).alias("time_segment")
    ).agg(
        count("*").alias("visits"),
        count_if(col("total_events") == 1).alias("bounces"),
        count_if(col("carts") > 0).alias("cart_visits"),
        converted_count.alias("buying_visits"),
        percent(converted_count, count("*")).alias("buying_pct"),
        mean(duration_seconds).alias("avg_seconds"),
        mean_dollars(F.sum(to_cents(col("revenue"))), count("*")).alias(
            "revenue_per_visit"
        ),
    )


def session_fragments(features: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events into one session fragment per user and tumbling window of length ``gap``."""
    time_window = window(
        "event_time", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    return (
        filter_dated(features)
        .groupBy("user_id", time_window["start"].alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *measure_aggregates(),
        )
        .drop("slot")
    )


def merge_sessions(
    fragments: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge each user's ``fragments`` that overlap or lie within ``gap``, adding ``extra_aggs``."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("session_start") > col("reach") + gap, lit(True))
    session_number = count_if(is_new_session).over(user_window)
    return (
        fragments.withColumn("reach", max_previous_end)
        .withColumn("visit", session_number)
        .groupBy("user_id", "visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(*MEASURES),
            *extra_aggs,
        )
        .drop("visit")
    )


def format_sessions(sessions: DataFrame) -> DataFrame:
    """Select the output columns of merged sessions, with revenue in dollars."""
    return sessions.select(
        "user_id",
        "session_start",
        "session_end",
        "total_events",
        *FUNNEL_COUNTS,
        revenue(),
    )
