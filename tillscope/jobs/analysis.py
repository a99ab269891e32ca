"""End-to-end analysis job that reads CSV exports and writes the output tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.feature_table import FEATURE_ROWS, LOAD_PROFILE, FeatureTable
from tillscope.jobs.journal import ProgressLogger
from tillscope.jobs.report import analyse
from tillscope.models.selection import Search
from tillscope.operators.customers import rfm_segments, segment_stats
from tillscope.operators.panels import PANEL_COLUMNS, descriptive_panels
from tillscope.operators.tallies import pre_aggregate
from tillscope.sources.csv import STRICT_PARSE_OPTIONS, Notation
from tillscope.storage.store import Store, Table, publish

log = logging.getLogger(__name__)

REPORT = Table(
    "report",
    "section string, item string, metric string, value double, model_value double",
)
DASHBOARD = Table("dashboard", PANEL_COLUMNS)

OUTPUT_TABLES = (FEATURE_ROWS, LOAD_PROFILE, DASHBOARD, REPORT)


def run_analysis(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    search_config: Search = Search(),
    header: str | None = None,
    parse_options: Notation = STRICT_PARSE_OPTIONS,
    journal: ProgressLogger = ProgressLogger(),
) -> Store:
    """Analyse the CSV exports at ``csv_path`` and publish ``OUTPUT_TABLES`` under ``output_path``.

    The previous run's tables are replaced in one atomic commit. Readers never see a mix of two
    runs, and uncommitted files from an interrupted run are ignored.
    """
    store = Store(spark, output_path)
    with journal.section("loading") as metrics:
        log.info("Loading %s into the feature table", csv_path)
        FeatureTable(spark, output_path).stage_csv(
            store, csv_path, header, parse_options
        )
        profile = store.read(LOAD_PROFILE)
        stats = profile.first()
        log.info("Kept %d of %d records", stats.total_records, stats.initial_count)
        log.info(
            "They span %s to %s; %d are undated",
            stats.min_date,
            stats.max_date,
            stats.undated,
        )
        if 2 * stats.undated > stats.total_records:
            log.warning(
                "Most times are missing or not in the format %r",
                parse_options.time_format,
            )
        metrics.update(
            initial_count=stats.initial_count, total_records=stats.total_records
        )

    results = analyse(store.read(FEATURE_ROWS), profile, search_config, journal)
    with journal.section("dashboard"):
        store.replace(DASHBOARD, results.dashboard)
        store.replace(REPORT, results.report)
        store.commit()
    log.info("Published version %d of %s", store.version, output_path)
    return store


def publish_dashboard(features: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the dashboard table with the descriptive panels, which do not require a model."""
    panels = descriptive_panels(
        pre_aggregate(features), segment_stats(rfm_segments(features))
    )
    return publish(panels, DASHBOARD, output_path)
