"""Streaming purchase intent scoring from cumulative browsing features and a saved model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.models.forest import (
    DEFAULT_FOREST,
    ForestParams,
    PurchaseModel,
    fit_purchase_model,
)
from tillscope.operators.cleaning import exclude_purchases
from tillscope.operators.users import (
    incremental_totals,
    derive_features,
    leak_free_user_features,
)
from tillscope.schemas import USER_PRODUCT_KEY
from tillscope.storage.store import Store, Table
from tillscope.streaming.live import LiveTable

INTENT = Table(
    "intent",
    "user_id bigint, total_events bigint, unique_products bigint, view_count bigint, "
    "cart_count bigint, probability double, prediction int",
    key=("user_id",),
)


class LiveIntent(LiveTable):
    """Rescores each batch's active users with the model saved in ``<root>/model``.

    Seen products are tracked in separate state, keyed by user and product. This keeps the distinct
    count exact and the per-user state a fixed size, regardless of how much a user browses.
    """

    is_stateful = True

    def fit_model(
        self, history: DataFrame, params: ForestParams = DEFAULT_FOREST
    ) -> None:
        """Fit and save the model, using only browsing events in ``history`` to match inference."""
        model = fit_purchase_model(leak_free_user_features(history), params)
        replace(model, browsing_only=True).save(self.spark, f"{self.root}/model")

    @cached_property
    def model(self) -> PurchaseModel:
        """The saved model, loaded on first access and cached."""
        model = PurchaseModel.load(self.spark, f"{self.root}/model")
        if not model.browsing_only:
            raise ValueError(
                f"the model in {self.root} must be fitted on browsing features"
            )
        return model

    def _transform(self, features: DataFrame) -> DataFrame:
        events = exclude_purchases(features)
        return incremental_totals(
            events,
            deduplicate_locally(events.select(*USER_PRODUCT_KEY)).dropDuplicates(),
        )

    def _apply(self, store: Store, batch: DataFrame) -> None:
        store.add(INTENT, self.model.score(derive_features(batch)))

    def _present(self, store: Store) -> DataFrame:
        return store.read(INTENT)


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Spark deduplicates a stream only after the shuffle, sending all copies of a row to one task.
    This causes skew when, for example, a bot reloads the same product all day.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
