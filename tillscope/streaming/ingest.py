"""Append incoming interactions to the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillscope.jobs.feature_table import FEATURE_ROWS
from tillscope.storage.store import Store
from tillscope.streaming.live import LiveTable


class LiveFeatures(LiveTable):
    """Appends to the feature table under ``root``, which may already exist from a batch load."""

    def _apply(self, store: Store, batch: DataFrame) -> None:
        store.add(FEATURE_ROWS, batch.withColumn("upload_date", lit(None).cast("date")))

    def _present(self, store: Store) -> DataFrame:
        return store.read(FEATURE_ROWS).drop("upload_date")
