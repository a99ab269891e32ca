"""Customer retention analysis: segment backtests, repurchase curves and brand loyalty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lag,
    lead,
    product,
    struct,
    substring_index,
)

from tillscope.functions.events import if_purchase
from tillscope.functions.money import mean_dollars
from tillscope.functions.rates import percent, percent_if_positive
from tillscope.operators.cleaning import filter_dated, filter_purchases
from tillscope.operators.customers import (
    assign_segments,
    buyer_histories,
    cutoff_date,
    score_buyers,
)
from tillscope.operators.tallies import revenue, sum_columns
from tillscope.rules import (
    HORIZON_DAYS,
    MAX_SILENCE_DAYS,
    SEGMENTATION,
    UNKNOWN,
    Segmentation,
)
from tillscope.storage.scratch import materialize


def segment_backtest(
    features: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    rules: Segmentation = SEGMENTATION,
) -> DataFrame:
    """Measure each segment's repurchases and revenue in a holdout of the last ``horizon_days``.

    Segments are assigned as of the cutoff date and are only actionable if their holdout results
    differ. Purchases without a date are excluded.
    """
    cutoff = cutoff_date(features, horizon_days)
    is_holdout = (col("event_date") > cutoff).alias("is_later")
    holdout_cents = lead("spend_cents").over(
        Window.partitionBy("user_id").orderBy("is_later")
    )
    histories = (
        buyer_histories(filter_purchases(filter_dated(features)), is_holdout)
        .withColumn("revenue_cents", holdout_cents)
        .where(~col("is_later"))
    )
    segments = assign_segments(score_buyers(histories, cutoff, "revenue_cents"), rules)
    totals = segments.groupBy("segment").agg(
        count("*").alias("customers"),
        count("revenue_cents").alias("returned"),
        *sum_columns("revenue_cents"),
    )
    return totals.select(
        "segment",
        cutoff.alias("cutoff_date"),
        "customers",
        "returned",
        percent(col("returned"), col("customers")).alias("returned_pct"),
        revenue(),
        mean_dollars(col("revenue_cents"), col("customers")).alias(
            "revenue_per_customer"
        ),
    )


def repurchase_curve(
    features: DataFrame, max_gap_days: int = MAX_SILENCE_DAYS
) -> DataFrame:
    """Estimate the cumulative repurchase rate by ``days`` since the first purchase.

    Only a purchase on a later date counts as a repurchase. A naive rate would treat recent buyers
    as churned, so this uses the Kaplan-Meier estimator: buyers are at risk (``waiting``) until they
    repurchase or are right-censored at the end of the :func:`observed_period`.

    Events outside that period are treated as undated, but the same buyers' other purchases still
    count. The windows run over one row per day, so their size is bounded by the date range.
    """
    daily = materialize(
        filter_dated(features).groupBy(if_purchase("user_id"), "event_date").count()
    )
    period = observed_period_scalar(daily, max_gap_days)
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    buyers = (
        daily.where(
            isnotnull("user_id") & col("event_date").between(period.since, period.until)
        )
        .withColumn("second_day", lead("event_date").over(user_window))
        .groupBy("user_id")
        .agg(
            F.min("event_date").alias("first_day"),
            F.min("second_day").alias("second_day"),
        )
    )
    observation_end = coalesce("second_day", period.until)
    risk_table = (
        buyers.withColumn("days", datediff(observation_end, "first_day"))
        .groupBy("days")
        .agg(count("*").alias("ended"), count("second_day").alias("returned"))
        .withColumn("waiting", F.sum("ended").over(Window.orderBy(desc("days"))))
    )
    survival = product(1 - col("returned") / col("waiting")).over(
        Window.orderBy("days")
    )
    returned_pct = (100 - 100 * survival).alias("returned_pct")
    return risk_table.select("days", "waiting", "returned", returned_pct)


def brand_loyalty(
    features: DataFrame, max_gap_days: int = MAX_SILENCE_DAYS
) -> DataFrame:
    """Compute next-purchase brand retention per department and brand.

    A buyer counts toward ``came_back`` if they bought in the department on a date after their first
    purchase of the brand, and toward ``stayed`` if they bought the brand on the earliest such date.
    Each buyer is counted once, so a shared account cannot inflate a brand's retention. Purchases
    without a brand, a category or a date in the :func:`observed_period` are excluded.
    """
    events = filter_dated(features).withColumn(
        "department", substring_index("category_code", ".", 1)
    )
    dept_keys = ["user_id", "department"]
    brand_keys = ["user_id", "department", "brand"]
    daily = materialize(
        events.groupBy(*map(if_purchase, brand_keys), "event_date").count()
    )
    period = observed_period_scalar(daily, max_gap_days)
    purchases = daily.where(
        (col("department") != UNKNOWN)
        & (col("brand") != UNKNOWN)
        & col("event_date").between(period.since, period.until)
    )

    def lead_date(keys: list[str]) -> Column:
        return lead("event_date").over(Window.partitionBy(*keys).orderBy("event_date"))

    visits = (
        purchases.select(*dept_keys, "event_date")
        .distinct()
        .withColumn("back_on", lead_date(dept_keys))
    )
    first_purchases = (
        purchases.withColumn("again_on", lead_date(brand_keys))
        .groupBy(*brand_keys)
        .agg(
            F.min("event_date").alias("event_date"), F.min("again_on").alias("again_on")
        )
    )
    return (
        first_purchases.join(visits, [*dept_keys, "event_date"])
        .groupBy("department", "brand")
        .agg(
            count("*").alias("buyers"),
            count("back_on").alias("came_back"),
            count_if(col("again_on") == col("back_on")).alias("stayed"),
        )
        .withColumn("stayed_pct", percent_if_positive(col("stayed"), col("came_back")))
    )


def observed_period_scalar(
    counts: DataFrame, max_gap_days: int = MAX_SILENCE_DAYS
) -> Column:
    """Return the :func:`observed_period` as a scalar subquery, for use in any expression."""
    return (
        observed_period(counts, max_gap_days).select(struct("since", "until")).scalar()
    )


def observed_period(
    counts: DataFrame, max_gap_days: int = MAX_SILENCE_DAYS
) -> DataFrame:
    """Infer the observation period (``since``, ``until``) from a ``count`` by ``event_date``.

    Dates are split into periods at gaps of more than ``max_gap_days`` (gaps and islands). The
    period with the most events is returned; the others are attributed to misconfigured clocks.
    """
    date_window = Window.orderBy("event_date")
    gap_days = datediff("event_date", lag("event_date").over(date_window))
    return (
        counts.groupBy("event_date")
        .agg(*sum_columns("count"))
        .withColumn("silence", gap_days)
        .withColumn(
            "stretch", count_if(col("silence") > max_gap_days).over(date_window)
        )
        .groupBy("stretch")
        .agg(
            F.min("event_date").alias("since"),
            F.max("event_date").alias("until"),
            *sum_columns("count"),
        )
        .orderBy(desc("count"), desc("since"))
        .limit(1)
        .select("since", "until")
    )
