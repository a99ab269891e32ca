"""Streaming customer segmentation."""

from pyspark.sql import DataFrame

from tillscope.jobs.customer_table import noting_latest_date, stored_latest_date
from tillscope.operators.customers import assign_segments, buyer_histories, score_buyers
from tillscope.storage.store import Store, Table
from tillscope.streaming.live import LiveTable

BUYERS = Table(
    "buyers",
    "user_id bigint, last_date date, frequency bigint, spend_cents double",
    key=("user_id",),
)


class LiveSegments(LiveTable):
    """Keeps three aggregates per buyer in streaming state and upserts only the changed buyers.

    Recency and segment are computed on read, so inactive buyers stay current without a rewrite.
    """

    is_stateful = True

    def _transform(self, features: DataFrame) -> DataFrame:
        return buyer_histories(features)

    def _apply(self, store: Store, batch: DataFrame) -> None:
        with noting_latest_date(store, batch, while_writing=True) as buyers:
            store.add(BUYERS, buyers)

    def _present(self, store: Store) -> DataFrame:
        return assign_segments(
            score_buyers(store.read(BUYERS), stored_latest_date(store))
        )
