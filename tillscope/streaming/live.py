"""Shared lifecycle for tables maintained by a streaming query.

No job sets a watermark: a clock reset or a delayed upload can make a row years late, and it must
still be counted. State that would otherwise grow unbounded is either fixed-size per key and kept in
RocksDB, or stored in date-partitioned tables where each batch reads only the affected partitions.
"""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.operators.cleaning import prepare
from tillscope.storage.store import Store

# Keep state that grows with the number of users off-heap. Session settings take precedence.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Prevents streams that start concurrently from reading or reverting each other's config overrides.
_STREAM_START_LOCK = threading.Lock()


class LiveTable(ABC):
    """Base class for a table under ``root`` that applies each micro-batch exactly once.

    A batch's rows and ID are committed atomically, so a batch that Spark replays after a crash is
    detected and skipped. The streaming checkpoint is also stored under ``root``.
    """

    # Whether the streaming plan aggregates. If so, each batch contains only the updated groups.
    is_stateful = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(
        self,
        interactions: DataFrame,
        every: str | None = None,
        state_stores: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over raw ``interactions``, resuming from the last checkpoint.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If set, the query runs until
        stopped. Otherwise, it processes the available data and terminates.

        ``state_stores`` is the number of state partitions for a stateful job and defaults to the
        session's shuffle partitions. Every batch commits each partition, and the number cannot be
        changed after the first run.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._transform(prepare(interactions))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .foreachBatch(self._commit_batch)
            .trigger(**trigger)
        )
        if not self.is_stateful:
            return writer.start()
        with _override_state_store_config(interactions.sparkSession, state_stores):
            return writer.start()

    def catch_up(
        self, interactions: DataFrame, state_stores: int | None = None
    ) -> None:
        """Process all available data, then stop."""
        self.start(interactions, state_stores=state_stores).awaitTermination()

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._present(Store(self.spark, self.root))

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, self.root)
        query_id = json.loads((store.root / "_checkpoint/metadata").read_text())["id"]
        if store.progress.setdefault("stream", query_id) != query_id:
            raise RuntimeError(
                f"{self.root} was filled under a checkpoint that is no longer there"
            )
        if batch_id <= store.progress.get("last_batch", -1):
            # Spark only commits a batch's state once its rows have been consumed.
            batch.write.format("noop").mode("append").save()
            return
        self._apply(store, batch)
        store.progress["last_batch"] = batch_id
        store.commit()

    def _transform(self, features: DataFrame) -> DataFrame:
        """Build the streaming plan. Only filters and projections applied here reach the scan."""
        return features

    @abstractmethod
    def _apply(self, store: Store, batch: DataFrame) -> None:
        """Merge one micro-batch of the streaming plan's output into the stored state."""

    @abstractmethod
    def _present(self, store: Store) -> DataFrame:
        """Build the output DataFrame from the stored state."""


@contextmanager
def _override_state_store_config(
    spark: SparkSession, state_stores: int | None
) -> Iterator[None]:
    """Temporarily apply the state store settings to the session.

    A query copies the session config when it starts, so it is safe to restore it afterwards.
    """
    with _STREAM_START_LOCK:
        overrides = {
            name: spark.conf.get(name, default)
            for name, default in ROCKSDB_STATE_CONFIG.items()
        }
        if state_stores is not None:
            overrides[_SHUFFLE_PARTITIONS_SETTING] = str(state_stores)
        previous_values = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
