"""Feature table of cleaned, enriched interactions, partitioned by event date."""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from tillscope.jobs.maintained import MaintainedTable
from tillscope.operators.cleaning import profile_measures
from tillscope.operators.tallies import measure_aggregates, revenue
from tillscope.sources.csv import STRICT_PARSE_OPTIONS, Notation, read_interactions
from tillscope.storage.store import Store, Table

# upload_date is null for rows that did not come in a nightly upload.
FEATURE_ROWS = Table(
    "features",
    "event_time timestamp_ntz, event_type string, product_id bigint, category_code string, "
    "brand string, price double, user_id bigint, event_hour int, event_date date, day_of_week int, "
    "is_weekend int, time_segment string, price_category string, upload_date date",
    filed_by="event_date",
    day_order=("event_type",),
)

LOAD_PROFILE = Table(
    "load_profile",
    "initial_count bigint, null_user_id bigint, null_product_id bigint, null_event_type bigint, "
    "total_records bigint, filled_brand bigint, filled_category bigint, filled_price bigint, "
    "undated bigint, min_date date, max_date date",
)


class FeatureTable(MaintainedTable):
    """Appends uploads to event date partitions, so late-arriving rows never rewrite files."""

    def load_csv(
        self,
        csv_path: str,
        header: str | None = None,
        parse_options: Notation = STRICT_PARSE_OPTIONS,
    ) -> None:
        """Build the table from CSV exports, and store the row counts before and after cleaning."""
        store = Store(self.spark, self.root)
        self.stage_csv(store, csv_path, header, parse_options)
        store.commit()

    def stage_csv(
        self,
        store: Store,
        csv_path: str,
        header: str | None = None,
        parse_options: Notation = STRICT_PARSE_OPTIONS,
    ) -> None:
        """Like :meth:`load_csv`, but the caller commits ``store`` together with other tables.

        Records are parsed, counted and written in a single pass. Counts are observed after the
        shuffle, in the write tasks, because only there does Spark count a retried task once.
        """
        observation = Observation()
        records = (
            read_interactions(
                _clone_session(self.spark), csv_path, header, parse_options
            )
            .withColumn("event_date", col("event_time").cast("date"))
            .hint("rebalance", "event_date")
            .observe(observation, to_json(struct(*profile_measures())).alias("profile"))
        )
        store.replace(FEATURE_ROWS, self._as_history(store, records), balanced=True)
        profile = from_json(lit(observation.get["profile"]), LOAD_PROFILE.columns)
        store.replace(
            LOAD_PROFILE, self.spark.range(0, 1, 1, 1).select(inline(array(profile)))
        )

    def daily_summary(self) -> DataFrame:
        """Return events, uploaded events, purchases and revenue per day, including ``undated``."""
        event_day = coalesce(col("event_date").cast("string"), lit("undated")).alias(
            "event_day"
        )
        return (
            self.read()
            .groupBy("event_date")
            .agg(*measure_aggregates(), count("upload_date").alias("uploaded_events"))
            .select(
                event_day, "total_events", "uploaded_events", "purchases", revenue()
            )
        )

    def _build(self, store: Store, features: DataFrame) -> None:
        store.replace(FEATURE_ROWS, features)

    def _merge(self, store: Store, features: DataFrame) -> None:
        store.add(FEATURE_ROWS, features)

    def _present(self, store: Store) -> DataFrame:
        return store.read(FEATURE_ROWS)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration to isolate ``observe`` calls.

    Once a session has used an ``Observation``, Spark can no longer serialize MLlib models fitted
    in it for its tasks. Using a separate session leaves the caller's session unaffected.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-level configs cannot be set here, and already apply to every session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session
