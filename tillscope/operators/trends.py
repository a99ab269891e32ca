"""User and traffic trends over the period covered by the event log.

Timestamps outside the :func:`~tillscope.operators.loyalty.observed_period` are treated as undated,
and undated rows are excluded. Every window runs over one row per day or week, so its partition size
is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofweek,
    explode,
    greatest,
    lag,
    lit,
    percentile,
    sequence,
    sqrt,
    when,
)

from tillscope.functions.clock import week_start
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.loyalty import observed_period, observed_period_scalar
from tillscope.operators.tallies import FUNNEL_COUNTS, aggregate_measures
from tillscope.rules import MAX_SILENCE_DAYS
from tillscope.storage.scratch import materialize

# Minimum weeks of history for a baseline. With fewer, one outlier would shift the median.
_MIN_WEEKS = 3


def growth_accounting(
    features: DataFrame, max_gap_days: int = MAX_SILENCE_DAYS
) -> DataFrame:
    """Split weekly ``active`` users into ``first_time``, ``retained`` and ``returned`` users.

    ``returned`` users are active again after at least one inactive week. ``lapsed`` users were
    active in the previous week but not in this one, so the net change in active users is
    ``first_time + returned - lapsed``. Weeks start on Monday. When ``full_week`` is false, the log
    covers only part of the week and ``lapsed`` may be overstated. All-zero weeks are omitted.
    """
    user_days = materialize(
        filter_dated(features).groupBy("user_id", "event_date").count()
    )
    period = observed_period_scalar(user_days, max_gap_days)
    week = col("week")
    gap_days = col("pause")
    is_active_week = col("days_later") == 0
    previous_active_week = lag(week).over(Window.partitionBy("user_id").orderBy(week))
    user_weeks = (
        user_days.where(col("event_date").between(period.since, period.until))
        .select("user_id", week_start(col("event_date")).alias("week"))
        .distinct()
        .withColumn("pause", datediff(week, previous_active_week))
        .withColumn("days_later", explode(lit([0, 7])))
    )
    retained = count_if(is_active_week & (gap_days == 7))
    return (
        user_weeks.groupBy(date_add(week, "days_later").alias("week"))
        .agg(
            count_if(is_active_week).alias("active"),
            count_if(is_active_week & gap_days.isNull()).alias("first_time"),
            retained.alias("retained"),
            count_if(is_active_week & (gap_days > 7)).alias("returned"),
            (count_if(~is_active_week) - retained).alias("lapsed"),
        )
        .where(week <= period.until)
        .withColumn(
            "full_week", (week >= period.since) & (date_add(week, 6) <= period.until)
        )
    )


def daily_anomalies(
    features: DataFrame,
    lookback_weeks: int = 5,
    ratio_threshold: float = 1.5,
    z_threshold: float = 4.0,
    max_gap_days: int = MAX_SILENCE_DAYS,
) -> DataFrame:
    """Flag anomalies in daily views, carts and purchases against a same-weekday baseline.

    The baseline, ``usual``, is the median for that weekday over the previous ``lookback_weeks``.
    ``verdict`` is ``spike`` or ``drop`` if ``events`` differs from the baseline both by a factor
    above ``ratio_threshold`` and by more than ``z_threshold`` times the baseline's square root.
    Otherwise it is ``normal``, or ``too_early`` in the first three weeks. Days without events count
    as 0, so a shop or tracking outage shows as a drop. The log's last day may be incomplete, so a
    drop on that day is labelled ``unfinished``.
    """
    if lookback_weeks < _MIN_WEEKS or ratio_threshold < 1:
        raise ValueError(
            f"compare with at least {_MIN_WEEKS} weeks, by a factor of at least 1"
        )
    daily_counts = materialize(
        aggregate_measures(filter_dated(features), "event_date").select(
            "event_date", col("total_events").alias("count"), *FUNNEL_COUNTS
        )
    )
    date_spine = observed_period(daily_counts, max_gap_days).select(
        explode(sequence("since", "until")).alias("event_date"), "until"
    )
    weekday_window = Window.partitionBy("metric", dayofweek("event_date")).orderBy(
        "event_date"
    )
    lookback_window = weekday_window.rowsBetween(-lookback_weeks, -1)
    events, baseline = col("events"), col("usual")
    has_history = count(events).over(lookback_window) >= _MIN_WEEKS
    is_significant = F.abs(events - baseline) > z_threshold * sqrt(
        greatest(baseline, lit(1))
    )
    drop_label = when(col("event_date") < col("until"), "drop").otherwise("unfinished")
    anomaly_label = (
        when(baseline.isNull(), "too_early")
        .when(is_significant & (events > baseline * ratio_threshold), "spike")
        .when(is_significant & (events * ratio_threshold < baseline), drop_label)
        .otherwise("normal")
    )
    return (
        date_spine.join(daily_counts, "event_date", "left")
        .fillna(0)
        .unpivot(["event_date", "until"], list(FUNNEL_COUNTS), "metric", "events")
        .withColumn(
            "usual", when(has_history, percentile(events, 0.5).over(lookback_window))
        )
        .select(
            "event_date", "metric", "events", "usual", anomaly_label.alias("verdict")
        )
    )
