"""Daily revenue by brand, updated incrementally from nightly uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.functions.labels import first_match
from tillscope.functions.money import to_dollars
from tillscope.jobs.maintained import MaintainedTable
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.revenue import aggregate_sales
from tillscope.operators.tallies import revenue
from tillscope.storage.store import Store, Table
from tillscope.storage.totals import upsert_aggregates

BRAND_DAYS = Table(
    "brand_days",
    "event_date date, brand string, num_sales bigint, revenue_cents double, "
    "history_sales bigint, history_cents double",
    key=("event_date", "brand"),
    filed_by="event_date",
)


class BrandTable(MaintainedTable):
    """Stores both initial-load and current totals to show the effect of late-arriving rows."""

    def _build(self, store: Store, features: DataFrame) -> None:
        baseline_cols = {
            "history_sales": col("num_sales"),
            "history_cents": col("revenue_cents"),
        }
        store.replace(
            BRAND_DAYS,
            aggregate_sales(filter_dated(features), *BRAND_DAYS.key).withColumns(
                baseline_cols
            ),
        )

    def _merge(self, store: Store, features: DataFrame) -> None:
        updates = aggregate_sales(filter_dated(features), *BRAND_DAYS.key)
        upsert_aggregates(
            store, BRAND_DAYS, updates, sums=["num_sales", "revenue_cents"]
        )

    def _present(self, store: Store) -> DataFrame:
        history_sales = col("history_sales")
        cases = [
            (history_sales.isNull(), "new"),
            (history_sales == col("num_sales"), "unchanged"),
        ]
        return store.read(BRAND_DAYS).select(
            *BRAND_DAYS.key,
            "num_sales",
            revenue(),
            to_dollars(col("history_cents")).alias("previous_revenue"),
            first_match(cases, "restated").alias("status"),
        )
