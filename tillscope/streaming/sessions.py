"""Streaming sessionization, where late events can extend or merge existing sessions."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    sequence,
    struct,
    when,
)

from tillscope.operators.sessions import (
    SESSION_GAP,
    session_fragments,
    format_sessions,
    merge_sessions,
)
from tillscope.storage.scratch import Checkpoints
from tillscope.storage.store import REMOVED, Store, Table
from tillscope.streaming.live import LiveTable

# A session is partitioned by its start date if it ends by the next day. Rare longer sessions go to
# the null partition, which every batch reads. This bounds the lookback for overlapping sessions.
SESSIONS = Table(
    "sessions",
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, total_events bigint, "
    "views bigint, carts bigint, purchases bigint, revenue_cents double, first_day date",
    key=("user_id", "session_start", "first_day"),
    filed_by="first_day",
)


class LiveSessions(LiveTable):
    """Merges each batch with adjacent stored sessions and upserts only the changed sessions."""

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, root)
        self.gap = gap

    def _transform(self, features: DataFrame) -> DataFrame:
        return features.select("user_id", "event_time", "event_type", "price")

    def _apply(self, store: Store, batch: DataFrame) -> None:
        with Checkpoints() as checkpoints:
            store.add(
                SESSIONS,
                self._changes(
                    store, checkpoints.keep(session_fragments(batch, self.gap))
                ),
            )

    def _changes(self, store: Store, fragments: DataFrame) -> DataFrame:
        existing = self._visits_near(store, fragments).withColumn(
            "was", struct(*SESSIONS.key)
        )
        sessions = merge_sessions(
            fragments.unionByName(existing, allowMissingColumns=True),
            self.gap,
            bool_or(isnull("was")).alias("has_new_rows"),
            collect_list("was").alias("absorbed"),
        )
        first_day = col("session_start").cast("date")
        ends_by_next_day = datediff(col("session_end").cast("date"), first_day) <= 1
        session_key = struct(*SESSIONS.key)
        # Upsert each changed session and write a tombstone for every other key merged into it.
        return (
            sessions.where("has_new_rows")
            .withColumn("first_day", when(ends_by_next_day, first_day))
            .withColumn("key", explode(array_union("absorbed", array(session_key))))
            .withColumn(REMOVED, ~col("key").eqNullSafe(session_key))
            .withColumns({name: col("key")[name] for name in SESSIONS.key})
        )

    def _visits_near(self, store: Store, fragments: DataFrame) -> DataFrame:
        gap_days = math.ceil(self.gap / timedelta(days=1))
        start = date_sub(col("session_start").cast("date"), gap_days + 1)
        end = date_add(col("session_end").cast("date"), gap_days)
        existing = store.read(
            SESSIONS, days=fragments.select(explode(sequence(start, end)))
        )
        return existing.join(
            fragments.select("user_id").distinct(), "user_id", "left_semi"
        )

    def _present(self, store: Store) -> DataFrame:
        return format_sessions(store.read(SESSIONS))
