"""Run the full analysis with file logging and write a one-page summary."""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tillscope.jobs.analysis import OUTPUT_TABLES, REPORT, run_analysis
from tillscope.jobs.journal import STARTED, ProgressLogger, logging_to, read_progress
from tillscope.models.selection import Search
from tillscope.operators.funnels import ALL
from tillscope.operators.panels import MODEL_METRICS
from tillscope.operators.tallies import FUNNEL_COUNTS
from tillscope.rules import SEGMENTATION
from tillscope.sources.csv import STRICT_PARSE_OPTIONS, Notation
from tillscope.storage.files import SharedPath

TOP_FEATURES = 5

# Report values keyed by section, item and metric.
ReportMetrics = dict[str, dict[str, dict[str, float | None]]]


@dataclass(frozen=True)
class RunSummary:
    """A completed run's single-row ``headline``, summary ``page`` and log/summary ``folder``."""

    headline: DataFrame
    page: str
    folder: str


def run_and_summarise(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    search_config: Search = Search(),
    header: str | None = None,
    notation: Notation = STRICT_PARSE_OPTIONS,
) -> RunSummary:
    """Run the analysis and write ``run.log`` and ``summary.txt`` to ``output_path/runs/<run id>``.

    The log is written incrementally. If the analysis fails, the exception propagates and no summary
    is written. Use :func:`last_run_progress` to inspect a failed or killed run.
    """
    run_dir = _new_run_folder(spark, output_path)
    start_time = time.monotonic()
    with logging_to(run_dir / "run.log") as append:
        store = run_analysis(
            spark,
            csv_path,
            output_path,
            search_config,
            header,
            notation,
            ProgressLogger(append),
        )
    elapsed_seconds = time.monotonic() - start_time

    report = store.read(REPORT)
    paths = [
        SharedPath(spark, path)
        for table in OUTPUT_TABLES
        for path in store.folders(table)
    ]
    sizes = {str(path): path.size() for path in [*paths, run_dir / "run.log"]}
    page = render_page(
        _collect_metrics(report), search_config.fits, elapsed_seconds, sizes
    )
    (run_dir / "summary.txt").write_text(page)
    return RunSummary(headline(report, search_config.fits), page, str(run_dir))


def last_run_progress(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each section's status and metrics from the latest run log under ``output_path``."""
    runs_dir = SharedPath(spark, f"{output_path}/runs")
    if not (run_ids := runs_dir.names()):
        raise FileNotFoundError(f"no run has been started in {output_path}")
    return read_progress(spark, f"{runs_dir}/{run_ids[-1]}/run.log")


def simulate_killed_run(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    at_section: str,
    header: str | None = None,
) -> None:
    """Start the analysis and abort it as soon as ``at_section`` is logged as started.

    As with a real kill, nothing more is logged and nothing is published. Use this to check what is
    recoverable on the file system of ``output_path`` before relying on it for a long run.
    """

    class SimulatedKill(BaseException):
        pass

    class AbortingProgressLogger(ProgressLogger):
        def note(
            self, section: str, status: str, metrics: Mapping[str, float | None]
        ) -> None:
            super().note(section, status, metrics)
            if (section, status) == (at_section, STARTED):
                raise SimulatedKill

    with suppress(SimulatedKill), logging_to(
        _new_run_folder(spark, output_path) / "run.log"
    ) as append:
        run_analysis(
            spark,
            csv_path,
            output_path,
            header=header,
            journal=AbortingProgressLogger(append),
        )


def headline(report: DataFrame, cv_fits: int) -> DataFrame:
    """Pivot the key metrics of a report table into a single row."""
    value = coalesce("value", "model_value")

    def is_metric(section: str, metric: str) -> Column:
        return (col("section") == section) & (col("metric") == metric)

    def pivot_metrics(section: str, data_type: str, *metrics: str) -> list[Column]:
        return [
            F.max(when(is_metric(section, metric), value)).cast(data_type).alias(metric)
            for metric in metrics
        ]

    def count_customers(segment: str) -> Column:
        condition = is_metric("customer_segmentation", "customers") & (
            col("item") == segment
        )
        col_name = f"{segment.lower().replace('-', '_')}_customers"
        return F.sum(when(condition, value).otherwise(0)).cast("bigint").alias(col_name)

    is_top_brand = is_metric("top_brands", "position") & (value == 1)
    is_top_feature = is_metric("feature_importance", "position") & (
        value <= TOP_FEATURES
    )
    top_features = sort_array(collect_list(when(is_top_feature, struct(value, "item"))))
    rates = ("view_to_cart", "view_to_purchase", "cart_abandonment")
    return report.agg(
        *pivot_metrics("load_profile", "bigint", "total_records"),
        *pivot_metrics("activity_summary", "bigint", "unique_products"),
        *pivot_metrics("behavior_analysis", "bigint", *FUNNEL_COUNTS),
        *pivot_metrics("behavior_analysis", "double", *rates),
        F.max(when(is_top_brand, col("item"))).alias("top_brand"),
        *pivot_metrics("behavior_analysis", "double", "top_brand_revenue"),
        *map(count_customers, SEGMENTATION.names),
        lit(cv_fits).alias("cv_fits"),
        *pivot_metrics("purchase_model_training", "double", *MODEL_METRICS),
        top_features["item"].alias("top_features"),
    )


def render_page(
    metrics: ReportMetrics, cv_fits: int, elapsed_seconds: float, sizes: dict[str, int]
) -> str:
    """Render the one-page summary as plain text."""
    profile = metrics["load_profile"][ALL]
    funnel = metrics["behavior_analysis"][ALL]
    model = metrics["purchase_model_training"][ALL]
    segments = _sort_by_metric_desc(metrics["customer_segmentation"], "avg_spend")
    time_segments = _sort_by_metric_desc(metrics["time_conversion"], "conversion_rate")
    sections = {
        "Execution": {
            "run time": f"{elapsed_seconds:.1f} s",
            "records read": _format_number(profile["initial_count"]),
            "records kept": _format_number(profile["total_records"]),
            "cross-validation fits": _format_number(cv_fits),
        },
        "Funnel": {
            **{name: _format_number(funnel[name]) for name in FUNNEL_COUNTS},
            "view to cart": f"{_format_number(funnel['view_to_cart'], 2)}%",
            "view to purchase": f"{_format_number(funnel['view_to_purchase'], 2)}%",
            "cart abandonment": f"{_format_number(funnel['cart_abandonment'], 2)}%",
        },
        "Conversion by time of day": {
            name: f"{_format_number(row['conversion_rate'], 2)}%"
            for name, row in time_segments
        },
        "Top brand": {
            name: f"${_format_number(row['revenue'], 2)}"
            for name, row in _top_k_by_position(metrics["top_brands"], 1)
        },
        "Customer segments": {
            name: f"{_format_number(row['customers'])} customers; on average ${_format_number(row['avg_spend'], 2)} "
            f"in {_format_number(row['avg_purchases'], 1)} purchases, the last "
            f"{_format_number(row['avg_recency'])} days ago"
            for name, row in segments
        },
        "Activity": {
            name.replace("_", " "): _format_number(count)
            for name, count in metrics["activity_summary"][ALL].items()
        },
        "Purchase model": {
            "forest": f"{_format_number(model['num_trees'])} trees of depth {_format_number(model['max_depth'])}",
            "users": f"{_format_number(model['train_users'])} fitted, {_format_number(model['test_users'])} held out",
            **{name: _format_number(model[name], 4) for name in MODEL_METRICS},
            "caution": "the features count purchase rows too, which flatters these figures",
        },
        "Feature importance": {
            name: f"{row['importance']:.1%}"
            for name, row in _top_k_by_position(
                metrics["feature_importance"], TOP_FEATURES
            )
        },
        "Output files": {path: f"{size:,} bytes" for path, size in sizes.items()},
    }
    blocks = (
        "\n".join(
            [title, *(f"  {label:<22} {text}" for label, text in entries.items())]
        )
        for title, entries in sections.items()
    )
    return "\n\n".join(blocks) + "\n"


def _new_run_folder(spark: SparkSession, output_path: str) -> SharedPath:
    """Return a unique run directory path whose name sorts by start time."""
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"
    return SharedPath(spark, f"{output_path}/runs/{run_id}")


def _collect_metrics(report: DataFrame) -> ReportMetrics:
    """Collect the report to the driver. It has fewer than 200 rows regardless of input size."""
    metrics: ReportMetrics = defaultdict(lambda: defaultdict(dict))
    metrics_df = report.select(
        "section", "item", "metric", coalesce("value", "model_value")
    )
    for section, item, metric, value in metrics_df.collect():
        metrics[section][item][metric] = value
    return metrics


def _sort_by_metric_desc(items: dict[str, dict], metric: str) -> list[tuple[str, dict]]:
    return sorted(items.items(), key=lambda item: (-item[1][metric], item[0]))


def _top_k_by_position(items: dict[str, dict], k: int) -> list[tuple[str, dict]]:
    return sorted(items.items(), key=lambda item: item[1]["position"])[:k]


def _format_number(value: float | None, decimals: int = 0) -> str:
    return "n/a" if value is None else f"{value:,.{decimals}f}"
