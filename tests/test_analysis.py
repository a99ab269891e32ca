"""End-to-end analysis tests, from CSV input to the stored report and its one-page summary."""

import shutil
from pathlib import Path

import pytest

from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    fetch_duckdb_records,
)
from tillscope.jobs import analysis, report
from tillscope.jobs.feature_table import FEATURE_ROWS
from tillscope.jobs.summary import (
    last_run_progress,
    simulate_killed_run,
    run_and_summarise,
)
from tillscope.models.examples import UntrainableError
from tillscope.models.forest import ForestParams
from tillscope.models.selection import Search
from tillscope.operators.panels import MODEL_METRICS
from tillscope.operators.users import FEATURES
from tillscope.plans import reports
from tillscope.plans.catalogue import catalogue
from tillscope.plans.inputs import csv_exports
from tillscope.sources.csv import HEADER
from tillscope.storage.store import Store

SQL = {name: query.sql for name, query in catalogue().items()}

# Maps each descriptive report section to its key column (None for single-row sections).
SECTIONS = {
    "load_profile": None,
    "behavior_analysis": None,
    "time_conversion": "time_segment",
    "top_brands": "brand",
    "revenue_by_price_category": "price_category",
    "customer_segmentation": "segment",
    "activity_summary": None,
}


@pytest.fixture(scope="module")
def records_dir(medium_dir, tmp_path_factory):
    """Parse the CSV exports with DuckDB and write the records as the interactions table."""
    records = query_duckdb(medium_dir, SQL["csv_interactions_read"]).fetchall()
    return write_tables(tmp_path_factory.mktemp("records"), interactions=records)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def run(spark, medium_dir, output):
    return run_and_summarise(spark, csv_exports(spark, medium_dir), output)


@pytest.fixture(scope="module")
def store(spark, run, output):
    return Store(spark, output)


@pytest.fixture(scope="module")
def model_figures(store):
    rows = store.read(analysis.REPORT).collect()
    assert all(row.value is None for row in rows if row.section not in SECTIONS)
    return {
        (row.item, row.metric): row.model_value
        for row in rows
        if row.section not in SECTIONS
    }


@pytest.mark.parametrize(("section", "key"), SECTIONS.items())
def test_report_contains_all_section_metrics(store, records_dir, section, key):
    expected = [
        (section, row[key] if key else "all", metric, float(value), None)
        for row in fetch_duckdb_records(records_dir, SQL[section])
        for metric, value in row.items()
        if isinstance(value, (int, float))
    ]
    assert_rows_equal(
        store.read(analysis.REPORT).where(f"section = '{section}'"), expected
    )


def test_model_metrics_are_consistent(model_figures, records_dir):
    metrics = {
        metric: value
        for (item, metric), value in model_figures.items()
        if item == "all"
    }
    labels = [
        user["purchased"]
        for user in fetch_duckdb_records(records_dir, SQL["user_features"])
    ]
    assert (
        metrics["train_users"] + metrics["test_users"]
        == metrics["users"]
        == len(labels)
    )
    assert metrics["buyers"] == sum(labels)
    assert (
        metrics["tp"] + metrics["fp"] + metrics["fn"] + metrics["tn"]
        == metrics["test_users"]
    )
    assert sum(model_figures[name, "importance"] for name in FEATURES) == pytest.approx(
        1
    )
    assert len(model_figures) == 15 + 2 * len(FEATURES)


def test_dashboard_has_eight_panels(store, records_dir, model_figures):
    panels_df = store.read(analysis.DASHBOARD)
    descriptive_df = panels_df.where(
        "panel NOT IN ('feature_importance', 'model_metrics')"
    )
    assert_matches_sql(descriptive_df, records_dir, SQL["dashboard_panels"])
    importances = sorted(
        ((model_figures[name, "importance"], name) for name in FEATURES), reverse=True
    )
    assert_rows_equal(
        panels_df.where("panel = 'feature_importance'").select("value", "label"),
        importances[:6],
    )
    panel_metrics = dict(
        panels_df.where("panel = 'model_metrics'").select("label", "value").collect()
    )
    run_metrics = {"cv_fits": 12, "total_records": store.read(FEATURE_ROWS).count()}
    assert (
        panel_metrics
        == {name: model_figures["all", name] for name in MODEL_METRICS} | run_metrics
    )


def test_headline_matches_report(run, records_dir, model_figures):
    (behavior,) = fetch_duckdb_records(records_dir, SQL["behavior_analysis"])
    (activity,) = fetch_duckdb_records(records_dir, SQL["activity_summary"])
    segment_sizes = dict(
        row[:2]
        for row in query_duckdb(records_dir, SQL["customer_segmentation"]).fetchall()
    )
    assert run.headline.first().asDict() == {
        "total_records": activity["total_events"],
        "unique_products": activity["unique_products"],
        **{
            name: pytest.approx(value)
            for name, value in behavior.items()
            if "best" not in name
        },
        "vip_customers": segment_sizes["VIP"],
        "loyal_customers": segment_sizes["Loyal"],
        "active_customers": segment_sizes["Active"],
        "at_risk_customers": segment_sizes["At-Risk"],
        "cv_fits": 12,
        **{name: model_figures["all", name] for name in MODEL_METRICS},
        "top_features": sorted(
            FEATURES, key=lambda name: model_figures[name, "position"]
        )[:5],
    }


def test_run_writes_summary_and_log(run, store):
    summary = Path(run.folder, "summary.txt").read_text(encoding="utf-8")
    headline = run.headline.first()
    assert summary == run.page
    assert [
        line for line in summary.splitlines() if line and not line.startswith(" ")
    ] == [
        "Execution",
        "Funnel",
        "Conversion by time of day",
        "Top brand",
        "Customer segments",
        "Activity",
        "Purchase model",
        "Feature importance",
        "Output files",
    ]
    assert (
        f"${headline.top_brand_revenue:,.2f}" in summary
        and f"{headline.auc:.4f}" in summary
    )
    assert all(store.folders(table)[0] in summary for table in analysis.OUTPUT_TABLES)
    assert (
        f"Kept {headline.total_records} of" in Path(run.folder, "run.log").read_text()
    )


def test_report_queries_match_stored_results(
    spark, run, store, medium_dir, records_dir
):
    assert_rows_equal(reports.executive_summary(spark, medium_dir), run.headline)
    assert_rows_equal(
        reports.full_analysis_run(spark, medium_dir), store.read(analysis.REPORT)
    )
    assert_rows_equal(
        reports.run_report(spark, records_dir), store.read(analysis.REPORT)
    )


def test_killed_run_preserves_metrics_of_finished_sections(
    spark, medium_dir, records_dir
):
    def fetch_metrics(query_name, columns="*"):
        (row,) = fetch_duckdb_records(
            records_dir, f"SELECT {columns} FROM ({SQL[query_name]})"
        )
        return [item for item in row.items() if isinstance(item[1], (int, float))]

    segments = query_duckdb(records_dir, SQL["customer_segmentation"]).fetchall()
    finished = {
        "loading": fetch_metrics("load_profile", "initial_count, total_records"),
        "behavior": fetch_metrics("behavior_analysis"),
        "segmentation": [row[:2] for row in segments],
        "activity": fetch_metrics("activity_summary"),
    }
    expected = [
        (section, metric, "finished", float(value))
        for section, metrics in finished.items()
        for metric, value in metrics
    ]
    unfinished = [
        ("model", "none", "started", None),
        ("dashboard", "none", "not_started", None),
    ]
    assert_rows_equal(
        reports.killed_run_summary(spark, medium_dir), expected + unfinished
    )


def test_log_is_readable_during_run(spark, empty_dir, tmp_path, monkeypatch):
    captured = []

    def capture_progress_and_raise(*_):
        (log_path,) = tmp_path.glob("runs/*/run.log")
        captured.extend(
            [log_path.read_text(), last_run_progress(spark, str(tmp_path)).collect()]
        )
        raise UntrainableError

    monkeypatch.setattr(report, "train", capture_progress_and_raise)
    with pytest.raises(UntrainableError):
        run_and_summarise(spark, csv_exports(spark, empty_dir), str(tmp_path))
    log_text, progress = captured
    assert "Kept 0 of 0 records" in log_text and "failed" not in log_text
    assert ("behavior", "top_brand_revenue", "finished", None) in progress
    assert ("model", "none", "started", None) in progress


def test_progress_ignores_earlier_runs_and_partial_log_line(
    spark, run, output, small_dir, tmp_path
):
    def get_statuses(output_dir):
        return dict(
            last_run_progress(spark, output_dir).select("section", "status").collect()
        )

    assert set(get_statuses(output).values()) == {"finished"}
    shutil.copytree(f"{output}/runs", tmp_path / "runs")
    simulate_killed_run(spark, csv_exports(spark, small_dir), str(tmp_path), "behavior")
    assert Store(spark, str(tmp_path)).version == 0
    expected = {
        "loading": "finished",
        "behavior": "started",
        "segmentation": "not_started",
    }
    assert expected.items() < get_statuses(str(tmp_path)).items()

    log_path = max(tmp_path.glob("runs/*/run.log"))
    *earlier_lines, last_line = log_path.read_text().splitlines()
    assert '"section": "behavior", "status": "started"' in last_line
    log_path.write_text("\n".join(earlier_lines))
    assert get_statuses(str(tmp_path))["loading"] == "started"


def test_failed_run_commits_nothing_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path / "output")
    exports = csv_exports(spark, awkward_dir)
    search_config = Search(grid=(ForestParams(num_trees=3, max_depth=3),), folds=2)

    def read_output_tables():
        return [
            Store(spark, output).read(table).collect()
            for table in analysis.OUTPUT_TABLES
        ]

    analysis.run_analysis(spark, exports, output, search_config)
    first_run_tables = read_output_tables()

    # A synthetic export with no buyers: loading succeeds, but model training fails.
    (tmp_path / "no-buyers.csv").write_text(
        f"{HEADER}\n2024-03-04 12:00:00,view,1,a,b,1.0,1\n"
    )
    with pytest.raises(UntrainableError):
        run_and_summarise(spark, str(tmp_path / "no-buyers.csv"), output, search_config)
    (failed_run_dir,) = Path(output, "runs").iterdir()
    assert "UntrainableError" in (failed_run_dir / "run.log").read_text()
    assert not (failed_run_dir / "summary.txt").exists()
    assert Store(spark, output).version == 1

    assert (
        run_and_summarise(spark, exports, output, search_config)
        .headline.first()
        .cv_fits
        == 2
    )
    for actual, expected in zip(read_output_tables(), first_run_tables):
        assert_rows_equal(actual, expected)
