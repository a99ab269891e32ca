"""Base class for tables with an initial historical load and incremental nightly updates."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscope.operators.cleaning import prepare
from tillscope.storage.store import Store

log = logging.getLogger(__name__)

# Progress key for the row count of each applied upload, keyed by upload date.
_APPLIED_UPLOADS_KEY = "applied_uploads"


class MaintainedTable(ABC):
    """A table under ``root`` to which each upload is applied exactly once.

    A run's rows and upload dates are committed atomically, so an interrupted run has no visible
    effect and a resubmitted upload is skipped. An upload must be complete when first submitted;
    a warning is logged if its row count has changed since it was applied.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def load_history(self, interactions: DataFrame) -> None:
        """Build the table from raw ``interactions``, overwriting any existing data."""
        store = Store(self.spark, self.root)
        self._build(store, self._as_history(store, interactions))
        store.commit()

    def apply_uploads(self, uploads: DataFrame) -> list[str]:
        """Merge the raw ``uploads`` that have not been applied yet and return their dates."""
        store = self._open()
        applied: dict[str, int] = store.progress[_APPLIED_UPLOADS_KEY]
        row_counts = uploads.groupBy("upload_date").count()
        incoming = dict(
            row_counts.select(col("upload_date").cast("string"), "count").collect()
        )
        if None in incoming:
            raise ValueError("every uploaded row needs an upload_date")
        if changed := [
            day for day, count in applied.items() if incoming.get(day, count) != count
        ]:
            log.warning(
                "%s: skipping uploads that changed after use: %s", self.root, changed
            )
        pending = sorted(incoming.keys() - applied.keys())
        log.info(
            "%s: %d of %d offered uploads are new",
            self.root,
            len(pending),
            len(incoming),
        )
        if pending:
            is_pending = col("upload_date").isin(
                [lit(day).cast("date") for day in pending]
            )
            self._merge(store, prepare(uploads.where(is_pending)))
            applied.update({day: incoming[day] for day in pending})
            store.commit()
        return pending

    def read(self) -> DataFrame:
        """Return the table as of its last commit."""
        return self._present(self._open())

    def _as_history(self, store: Store, interactions: DataFrame) -> DataFrame:
        """Reset the applied uploads in ``store`` and return the features for a full rebuild."""
        store.progress[_APPLIED_UPLOADS_KEY] = {}
        return prepare(interactions).withColumn("upload_date", lit(None).cast("date"))

    def _open(self) -> Store:
        store = Store(self.spark, self.root)
        if _APPLIED_UPLOADS_KEY not in store.progress:
            raise FileNotFoundError(f"no history has been loaded into {self.root}")
        return store

    @abstractmethod
    def _build(self, store: Store, features: DataFrame) -> None:
        """Rebuild the stored state from the historical ``features``."""

    @abstractmethod
    def _merge(self, store: Store, features: DataFrame) -> None:
        """Merge the ``features`` of new uploads into the stored state."""

    @abstractmethod
    def _present(self, store: Store) -> DataFrame:
        """Return the stored state in the table's output schema."""
