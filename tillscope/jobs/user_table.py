"""Per-user feature table, updated incrementally from nightly uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.events import count_events
from tillscope.jobs.maintained import MaintainedTable
from tillscope.operators.users import (
    ADDITIVE_TOTALS,
    FEATURES,
    incremental_totals,
    derive_features,
    label,
)
from tillscope.rules import PURCHASE
from tillscope.schemas import USER_PRODUCT_KEY
from tillscope.storage.store import Store, Table
from tillscope.storage.totals import upsert_aggregates

USER_TOTALS = Table(
    "users",
    "user_id bigint, total_events bigint, unique_products bigint, view_count bigint, "
    "cart_count bigint, weekend_activity bigint, price_cents double, max_price double, "
    "purchase_count bigint, last_upload_date date",
    key=("user_id",),
)

# One row per user-product pair, because a per-user set could be too large for a shared account.
SEEN_PRODUCTS = Table("seen_products", "user_id bigint, product_id bigint")


class UserTable(MaintainedTable):
    """Stores per-user totals and distinct products to derive exact features without raw history."""

    def _build(self, store: Store, features: DataFrame) -> None:
        store.replace(SEEN_PRODUCTS, features.select(*USER_PRODUCT_KEY).distinct())
        store.replace(
            USER_TOTALS,
            _aggregate_user_totals(features, store.last_write(SEEN_PRODUCTS)),
        )

    def _merge(self, store: Store, features: DataFrame) -> None:
        pairs = features.select(*USER_PRODUCT_KEY).distinct()
        existing_pairs = store.read(
            SEEN_PRODUCTS, keys=features.select(*USER_PRODUCT_KEY)
        )
        store.add(
            SEEN_PRODUCTS,
            pairs.join(existing_pairs, list(USER_PRODUCT_KEY), "left_anti"),
        )
        upsert_aggregates(
            store,
            USER_TOTALS,
            _aggregate_user_totals(features, store.last_write(SEEN_PRODUCTS)),
            sums=[*ADDITIVE_TOTALS, "purchase_count"],
            maxima=["max_price", "last_upload_date"],
        )

    def _present(self, store: Store) -> DataFrame:
        users = derive_features(store.read(USER_TOTALS))
        return users.select(
            "user_id", *FEATURES, "purchase_count", label(), "last_upload_date"
        )


def _aggregate_user_totals(features: DataFrame, new_products: DataFrame) -> DataFrame:
    return incremental_totals(
        features,
        new_products,
        count_events(PURCHASE).alias("purchase_count"),
        F.max("upload_date").alias("last_upload_date"),
    )
