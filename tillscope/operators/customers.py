"""Recency, frequency and monetary (RFM) scoring and customer segmentation.

These operators read only ``user_id``, ``event_type``, ``event_date`` and ``price``, so they also
work on an order table through :func:`tillscope.sources.adapters.purchases_from_orders`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    lit,
    mean,
    size,
    struct,
    unix_date,
    when,
)

from tillscope.functions.events import count_events, if_purchase, purchase_cents
from tillscope.functions.labels import customer_segment
from tillscope.functions.money import mean_dollars, to_cents, to_dollars
from tillscope.operators.joins import attach_row, join_summary
from tillscope.operators.ordering import running_totals, top_k
from tillscope.operators.revenue import revenue_order
from tillscope.operators.tallies import sum_columns
from tillscope.rules import PURCHASE, SEGMENTATION, Segmentation
from tillscope.storage.scratch import materialize


def latest_date(features: DataFrame) -> DataFrame:
    """Return a single row with the latest event date, the reference date for recency."""
    return features.agg(F.max("event_date").alias("max_date"))


def cutoff_date(features: DataFrame, days_before_end: int) -> Column:
    """Return the latest event date minus ``days_before_end``.

    The date is collected to the driver as a literal so that filters on it can be pushed down.
    """
    (epoch_day,) = (
        latest_date(features).select(unix_date("max_date") - days_before_end).first()
    )
    return date_from_unix_date(lit(epoch_day).cast("int"))


def buyer_histories(features: DataFrame, *by: Column) -> DataFrame:
    """Aggregate ``last_date``, ``frequency`` and ``spend_cents`` per buyer, in batch or streaming.

    Non-purchase events are grouped under a null ``user_id`` with frequency 0. Their latest date is
    retained because the recency reference date would otherwise require a second scan.
    """
    return features.groupBy(if_purchase("user_id"), *by).agg(
        F.max("event_date").alias("last_date"),
        count_events(PURCHASE).alias("frequency"),
        F.sum(purchase_cents()).alias("spend_cents"),
    )


def score_buyers(histories: DataFrame, as_of: Column, *extra_cols: str) -> DataFrame:
    """Compute recency (days before ``as_of``), frequency and dollar spend from buyer histories."""
    return histories.where(col("frequency") > 0).select(
        "user_id",
        datediff(as_of, "last_date").alias("recency"),
        "frequency",
        to_dollars(col("spend_cents")).alias("monetary"),
        *extra_cols,
    )


def assign_segments(scores: DataFrame, rules: Segmentation = SEGMENTATION) -> DataFrame:
    """Add a ``segment`` column based on each buyer's RFM scores."""
    segment = customer_segment(col("recency"), col("frequency"), col("monetary"), rules)
    return scores.withColumn("segment", segment)


def rfm_scores(features: DataFrame) -> DataFrame:
    """Compute each buyer's RFM scores as of the latest event date."""
    histories = buyer_histories(features)
    # Taking the max over all aggregates keeps both subplans identical, so they share one scan.
    latest_history = histories.agg(
        F.max(struct("last_date", "frequency", "spend_cents"))
    )
    return score_buyers(histories, latest_history.scalar()["last_date"])


def rfm_segments(features: DataFrame, rules: Segmentation = SEGMENTATION) -> DataFrame:
    """Return each buyer's RFM scores and segment."""
    return assign_segments(rfm_scores(features), rules)


def segment_stats(segments: DataFrame) -> DataFrame:
    """Compute customer counts and averages per segment from the output of :func:`rfm_segments`."""
    spend_cents = F.sum(to_cents(col("monetary")))
    return segments.groupBy("segment").agg(
        count("*").alias("customers"),
        mean_dollars(spend_cents, count("*")).alias("avg_spend"),
        mean("frequency").alias("avg_purchases"),
        mean("recency").alias("avg_recency"),
    )


def segment_top_brands(
    features: DataFrame, k: int = 10, rules: Segmentation = SEGMENTATION
) -> DataFrame:
    """Return the top ``k`` brands by revenue in each segment, with distinct buyer counts."""
    by_brand = materialize(buyer_histories(features, if_purchase("brand")))
    histories = by_brand.groupBy("user_id").agg(
        F.max("last_date").alias("last_date"),
        *sum_columns("frequency", "spend_cents"),
        count("*").alias("brands"),
    )
    scores = score_buyers(
        histories, by_brand.agg(F.max("last_date")).scalar(), "brands"
    )
    segments = assign_segments(scores, rules).select("user_id", "segment", "brands")
    brand_revenue = (
        join_summary(by_brand, segments, ["user_id"], "brands")
        .groupBy("segment", "brand")
        .agg(
            to_dollars(F.sum("spend_cents")).alias("revenue"),
            count("*").alias("buyers"),
        )
    )
    ranked = top_k(brand_revenue, revenue_order("brand"), k, within=["segment"])
    return ranked.select("segment", "brand", "position", "revenue", "buyers")


def rfm_quantile_scores(scores: DataFrame, levels: int = 5) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` for each RFM measure.

    Scores are based on the fraction of buyers with a strictly worse value. The lower bound of each
    quantile comes from the exact distribution. Only these few thresholds are attached to the
    buyers, which avoids a skewed join on a value that most buyers share.
    """
    scores = materialize(scores)
    measures = {
        "r_score": coalesce(-col("recency").cast("double"), lit(float("-inf"))),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }
    histogram = (
        scores.withColumns(measures)
        .unpivot([], list(measures), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(count("*").alias("buyers"))
    )
    buyers_below = col("running_buyers") - col("buyers")

    def get_threshold(measure: str, quantile: int) -> Column:
        reaches_quantile = levels * buyers_below >= quantile * col("all_buyers")
        return F.min(when((col("measure") == measure) & reaches_quantile, col("merit")))

    quantiles = range(1, levels)
    thresholds = running_totals(
        histogram, ["merit"], ["buyers"], within=["measure"]
    ).agg(
        *(
            array(*(get_threshold(name, q) for q in quantiles)).alias(name)
            for name in measures
        )
    )

    def get_score(name: str) -> Column:
        return 1 + size(F.filter(name, lambda threshold: measures[name] >= threshold))

    return attach_row(scores, thresholds).withColumns(
        {name: get_score(name) for name in measures}
    )
