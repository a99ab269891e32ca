"""Streaming conversion funnels by time of day and by hourly window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, datediff, window

from tillscope.functions.events import is_event
from tillscope.functions.rates import conversion_rate, funnel_rates, view_to_purchase
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.funnels import ALL
from tillscope.operators.tallies import FUNNEL_COUNTS, sum_columns, aggregate_measures
from tillscope.rules import FUNNEL_EVENTS, MAX_DELAY_DAYS
from tillscope.storage.store import Store, Table
from tillscope.storage.totals import upsert_aggregates
from tillscope.streaming.live import LiveTable

TIME_CONVERSION = Table(
    "time_conversion",
    "time_segment string, views bigint, carts bigint, purchases bigint, view_to_cart double, "
    "view_to_purchase double, cart_abandonment double, conversion_rate double",
)

HOURS = Table(
    "hours",
    "window_start timestamp_ntz, views bigint, carts bigint, purchases bigint, late_rows bigint",
    key=("window_start",),
)

LATE_ROWS = Table(
    "late_rows",
    "upload_date date, event_time timestamp_ntz, event_type string, product_id bigint, "
    "category_code string, brand string, price double, user_id bigint",
    filed_by="upload_date",
)


class LiveTimeConversion(LiveTable):
    """Funnel metrics for each time-of-day segment, plus an ``all`` rollup.

    The few output rows are the only state needed. A streaming aggregation would spread them over
    one state store per shuffle partition.
    """

    def _transform(self, features: DataFrame) -> DataFrame:
        return features.select("time_segment", "event_type", "price")

    def _apply(self, store: Store, batch: DataFrame) -> None:
        existing = store.read(TIME_CONVERSION).where(col("time_segment") != ALL)
        partials = aggregate_measures(batch, "time_segment").unionByName(
            existing, allowMissingColumns=True
        )
        counts = (
            partials.rollup("time_segment")
            .agg(*sum_columns(*FUNNEL_COUNTS))
            .fillna(ALL)
        )
        store.replace(
            TIME_CONVERSION, counts.select("*", *funnel_rates(), conversion_rate())
        )

    def _present(self, store: Store) -> DataFrame:
        return store.read(TIME_CONVERSION)


class LiveHourlyFunnel(LiveTable):
    """Funnel metrics per hourly tumbling window, computed from a stream of uploads.

    A row uploaded more than ``max_delay_days`` after its event date is quarantined and counted only
    as late. Lateness is evaluated per row: a watermark would depend on earlier rows, so a single
    future timestamp caused by clock skew could make it drop on-time rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_delay_days: int = MAX_DELAY_DAYS
    ) -> None:
        super().__init__(spark, root)
        self.max_delay_days = max_delay_days

    def late_rows(self) -> DataFrame:
        """Return the quarantined late rows."""
        return Store(self.spark, self.root).read(LATE_ROWS)

    def _transform(self, features: DataFrame) -> DataFrame:
        is_late = datediff("upload_date", "event_date") > self.max_delay_days
        return filter_dated(features).withColumn("is_late", is_late)

    def _apply(self, store: Store, batch: DataFrame) -> None:
        is_late = col("is_late")
        store.add(LATE_ROWS, batch.where(is_late))
        counts = batch.groupBy(
            window("event_time", "1 hour")["start"].alias("window_start")
        ).agg(
            *(
                count_if(is_event(event_type) & ~is_late).alias(name)
                for event_type, name in zip(FUNNEL_EVENTS, FUNNEL_COUNTS)
            ),
            count_if(is_late).alias("late_rows"),
        )
        upsert_aggregates(store, HOURS, counts, sums=[*FUNNEL_COUNTS, "late_rows"])

    def _present(self, store: Store) -> DataFrame:
        counts = store.read(HOURS)
        return counts.select(
            "window_start", *FUNNEL_COUNTS, view_to_purchase(), "late_rows"
        )
