"""Compute all analysis sections from the feature table and build the report and dashboard."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType

from tillscope.jobs.journal import ProgressLogger
from tillscope.models.selection import Search, train
from tillscope.operators import customers, funnels, panels, revenue
from tillscope.operators.tallies import pre_aggregate
from tillscope.operators.users import user_features
from tillscope.sources.literals import create_literal_df
from tillscope.storage.scratch import materialize
from tillscope.threads import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisResults:
    """The analysis results as two small DataFrames.

    ``report`` is in long format, with one row per ``section``, ``item`` and ``metric``. Descriptive
    metrics are in ``value`` and model-dependent metrics in ``model_value``. ``dashboard`` holds
    the panel data.
    """

    report: DataFrame
    dashboard: DataFrame


def analyse(
    features: DataFrame,
    profile: DataFrame,
    search_config: Search = Search(),
    journal: ProgressLogger = ProgressLogger(),
) -> AnalysisResults:
    """Summarise ``features`` and their load ``profile``, then fit the purchase model.

    The fast sections run first, so ``journal`` has logged their metrics even if training is killed.
    """
    with journal.section("behavior") as metrics:
        totals = pre_aggregate(features)
        behavior = _record_metrics(
            "behavior_analysis", funnels.behavior_report(totals), metrics
        )
    with journal.section("segmentation") as metrics:
        segments = materialize(
            customers.segment_stats(customers.rfm_segments(features))
        )
        metrics.update(sorted(segments.select("segment", "customers").collect()))
    with journal.section("activity") as metrics:
        activity = _record_metrics(
            "activity_summary", funnels.activity_summary(features), metrics
        )
    with journal.section("model") as metrics:
        base_sections = [_unpivot_metrics("load_profile", profile), behavior, activity]
        tasks = [
            lambda: _build_model_results(features, profile, search_config, metrics),
            lambda: _build_descriptive_results(totals, segments, base_sections),
        ]
        model_results, descriptive_results = run_concurrently(
            features.sparkSession, tasks
        )
    return AnalysisResults(
        descriptive_results.report.unionByName(
            model_results.report, allowMissingColumns=True
        ),
        descriptive_results.dashboard.unionByName(model_results.dashboard),
    )


def _build_descriptive_results(
    totals: DataFrame, segments: DataFrame, base_sections: list[DataFrame]
) -> AnalysisResults:
    """Build the descriptive results from small aggregates, without rescanning the events."""
    price_category_revenue = revenue.revenue_by_price_category(totals)
    sections = [
        *base_sections,
        _unpivot_metrics(
            "time_conversion", funnels.time_conversion(totals), "time_segment"
        ),
        _unpivot_metrics("top_brands", revenue.top_brands(totals), "brand"),
        _unpivot_metrics(
            "revenue_by_price_category", price_category_revenue, "price_category"
        ),
        _unpivot_metrics("customer_segmentation", segments, "segment"),
    ]
    return AnalysisResults(
        materialize(reduce(DataFrame.unionByName, sections)),
        materialize(panels.descriptive_panels(totals, segments)),
    )


def _build_model_results(
    features: DataFrame, profile: DataFrame, search_config: Search, figures: dict
) -> AnalysisResults:
    result = train(user_features(features), search_config)
    log.info(
        "Selected %s after %d cross-validation fits",
        result.comparison.best,
        search_config.fits,
    )
    evaluation = materialize(result.evaluation())
    importances = result.model.importances(features.sparkSession)
    report = _record_metrics(
        "purchase_model_training", evaluation, figures
    ).unionByName(_unpivot_metrics("feature_importance", importances, "feature"))
    total_records = profile.select("total_records").scalar()
    extra_cols = {"cv_fits": lit(search_config.fits), "total_records": total_records}
    metrics_panel = panels.model_panel(
        evaluation.withColumns(extra_cols), [*panels.MODEL_METRICS, *extra_cols]
    )
    return AnalysisResults(
        report.withColumnRenamed("value", "model_value"),
        panels.importance_panel(importances).unionByName(metrics_panel),
    )


def _record_metrics(section: str, metrics_df: DataFrame, figures: dict) -> DataFrame:
    """Collect a single-row DataFrame's metrics once into ``figures`` and return report rows."""
    figures.update(metrics_df.select(_numeric_columns(metrics_df)).first().asDict())
    rows = [(section, funnels.ALL, metric, value) for metric, value in figures.items()]
    return create_literal_df(
        metrics_df.sparkSession,
        rows,
        "section string, item string, metric string, value double",
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _unpivot_metrics(section: str, df: DataFrame, key: str | None = None) -> DataFrame:
    metric_structs = (
        struct(lit(name).alias("metric"), col(name).cast("double").alias("value"))
        for name in _numeric_columns(df)
    )
    item = (col(key) if key else lit(funnels.ALL)).alias("item")
    return df.select(
        lit(section).alias("section"), item, inline(array(*metric_structs))
    )
