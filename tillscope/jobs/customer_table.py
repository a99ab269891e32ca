"""Customer segments that nightly uploads keep current."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tillscope.jobs.maintained import MaintainedTable
from tillscope.operators.customers import assign_segments, buyer_histories, score_buyers
from tillscope.storage.scratch import Checkpoints
from tillscope.storage.store import Store, Table
from tillscope.storage.totals import upsert_aggregates

CUSTOMERS = Table(
    "customers",
    "user_id bigint, last_date date, frequency bigint, spend_cents double, previous_segment string",
    key=("user_id",),
)

_LATEST_DATE_KEY = "latest_event_date"


class CustomerTable(MaintainedTable):
    """Stores per-buyer purchase aggregates and a single table-wide latest event date.

    Recency and segment are derived from these at read time, so buyers with no new rows stay up to
    date without being rewritten. ``previous_segment`` is the segment as of the initial load.
    """

    def _build(self, store: Store, features: DataFrame) -> None:
        store.progress.pop(_LATEST_DATE_KEY, None)
        with noting_latest_date(store, buyer_histories(features)) as buyers:
            scores = score_buyers(
                buyers, stored_latest_date(store), "last_date", "spend_cents"
            )
            segments = assign_segments(scores).withColumnRenamed(
                "segment", "previous_segment"
            )
            store.replace(CUSTOMERS, segments)

    def _merge(self, store: Store, features: DataFrame) -> None:
        with noting_latest_date(store, buyer_histories(features)) as updates:
            upsert_aggregates(
                store,
                CUSTOMERS,
                updates,
                ["frequency", "spend_cents"],
                maxima=["last_date"],
            )

    def _present(self, store: Store) -> DataFrame:
        scores = score_buyers(
            store.read(CUSTOMERS), stored_latest_date(store), "previous_segment"
        )
        return assign_segments(scores).select(
            "user_id", "recency", "frequency", "monetary", "segment", "previous_segment"
        )


def stored_latest_date(store: Store) -> Column:
    """Return the latest event date recorded in ``store``, or null if there is none."""
    return lit(store.progress.get(_LATEST_DATE_KEY)).cast("date")


@contextmanager
def noting_latest_date(
    store: Store, histories: DataFrame, while_writing: bool = False
) -> Iterator[DataFrame]:
    """Yield the buyers in ``histories`` and advance the store's event date high-water mark.

    By default ``histories`` is checkpointed, so the block can use the updated date and read the
    buyers repeatedly. If the block only writes them once, set ``while_writing`` to collect the date
    with an ``Observation`` instead. The date is then updated when the block exits.
    """
    latest_date = greatest(F.max("last_date"), stored_latest_date(store)).cast("string")
    is_buyer = col("frequency") > 0
    if while_writing:
        observation = Observation()
        yield histories.observe(observation, latest_date.alias("latest")).where(
            is_buyer
        )
        store.progress[_LATEST_DATE_KEY] = observation.get["latest"]
    else:
        with Checkpoints() as checkpoints:
            histories = checkpoints.keep(histories)
            (store.progress[_LATEST_DATE_KEY],) = histories.agg(latest_date).first()
            yield histories.where(is_buyer)
