"""Streaming brand leaderboard over sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window

from tillscope.operators.cleaning import filter_dated, filter_purchases
from tillscope.operators.ordering import top_k
from tillscope.operators.revenue import revenue_order, aggregate_sales
from tillscope.operators.tallies import revenue
from tillscope.storage.store import Store, Table
from tillscope.storage.totals import upsert_aggregates
from tillscope.streaming.live import LiveTable

# Store all brands: a late purchase or a negative price can move any of them into the top k.
WINDOW_SALES = Table(
    "window_sales",
    "window_date date, window_start timestamp_ntz, brand string, num_sales bigint, "
    "revenue_cents double",
    key=("window_date", "window_start", "brand"),
    filed_by="window_date",
)

LEADERBOARD = Table(
    "leaderboard",
    "window_start timestamp_ntz, brand string, position int, revenue double, num_sales bigint",
    key=("window_start", "position"),
)


class LiveTopBrands(LiveTable):
    """Top ``k`` brands by revenue per window. Each batch re-ranks only the dates with new sales."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        k: int = 10,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, root)
        self.k, self.length, self.slide = k, length, slide

    def _transform(self, features: DataFrame) -> DataFrame:
        start = window("event_time", self.length, self.slide)["start"].alias(
            "window_start"
        )
        windowed = filter_purchases(filter_dated(features)).select(
            start, "event_type", "brand", "price"
        )
        return windowed.withColumn("window_date", col("window_start").cast("date"))

    def _apply(self, store: Store, batch: DataFrame) -> None:
        batch_sales = aggregate_sales(batch, *WINDOW_SALES.key)
        upsert_aggregates(
            store, WINDOW_SALES, batch_sales, sums=["num_sales", "revenue_cents"]
        )
        affected_days = store.last_write(WINDOW_SALES).select("window_date")
        sales = store.read(WINDOW_SALES, affected_days).select("*", revenue())
        store.add(
            LEADERBOARD, top_k(sales, revenue_order("brand"), self.k, ["window_start"])
        )

    def _present(self, store: Store) -> DataFrame:
        return store.read(LEADERBOARD)
