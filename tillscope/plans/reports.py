"""The dashboard, the full report and the one-page summary."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.analysis import REPORT, publish_dashboard, run_analysis
from tillscope.jobs.report import analyse
from tillscope.jobs.summary import (
    last_run_progress,
    simulate_killed_run,
    run_and_summarise,
)
from tillscope.plans.customers import CUSTOMER_SEGMENTATION_SQL
from tillscope.plans.funnels import FUNNEL_METRICS_SQL, TIME_CONVERSION_SQL
from tillscope.plans.inputs import csv_exports, history
from tillscope.plans.loading import load_profile
from tillscope.plans.revenue import REVENUE_BY_PRICE_CATEGORY_SQL, TOP_BRANDS_SQL
from tillscope.sources.csv import HEADER
from tillscope.storage.scratch import new_scratch_path


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data for the dashboard's six descriptive panels."""
    return publish_dashboard(
        history(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


DASHBOARD_PANELS_SQL = f"""
WITH funnel AS ({FUNNEL_METRICS_SQL}),
panels(panel, label, place, value) AS (
    SELECT 'funnel', unnest(['Views', 'Cart', 'Purchases']), unnest([1, 2, 3]),
        unnest([views, carts, purchases])::DOUBLE
    FROM funnel
    UNION ALL
    SELECT 'event_distribution', unnest(['view', 'cart', 'purchase']), unnest([1, 2, 3]),
        unnest([views, carts, purchases])
    FROM funnel
    UNION ALL
    SELECT 'top_brands', brand, position, revenue FROM ({TOP_BRANDS_SQL}) WHERE position <= 8
    UNION ALL
    SELECT 'segments', segment, row_number() OVER (ORDER BY avg_spend DESC, segment), customers
    FROM ({CUSTOMER_SEGMENTATION_SQL})
    UNION ALL
    SELECT 'time_conversion', time_segment, place, coalesce(conversion_rate, 0)
    FROM (VALUES ('morning', 1), ('afternoon', 2), ('evening', 3), ('night', 4))
        day_parts(time_segment, place)
    LEFT JOIN ({TIME_CONVERSION_SQL}) USING (time_segment)
    UNION ALL
    SELECT 'price_categories', price_category,
        list_position(['budget', 'mid-range', 'premium'], price_category), revenue
    FROM ({REVENUE_BY_PRICE_CATEGORY_SQL}))
SELECT panel, label, row_number() OVER (PARTITION BY panel ORDER BY place)::INT AS position, value,
    if(panel IN ('event_distribution', 'segments'),
       coalesce(100 * value / nullif(sum(value) OVER (PARTITION BY panel), 0), 0), NULL) AS pct
FROM panels"""


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all report metrics from the interactions table without writing output tables."""
    return analyse(history(spark, data_dir), load_profile(spark, data_dir)).report


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the CSV exports, write its tables and return the report."""
    exports_path = csv_exports(spark, data_dir)
    output_path = new_scratch_path(spark, "analysis")
    return run_analysis(spark, exports_path, output_path, header=HEADER).read(REPORT)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis with a run log and a one-page summary, and return the key metrics."""
    exports_path = csv_exports(spark, data_dir)
    output_path = new_scratch_path(spark, "analysis")
    return run_and_summarise(spark, exports_path, output_path, header=HEADER).headline


def killed_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run killed at the start of model training and return its logged progress."""
    exports_path = csv_exports(spark, data_dir)
    output_path = new_scratch_path(spark, "analysis")
    simulate_killed_run(
        spark, exports_path, output_path, at_section="model", header=HEADER
    )
    return last_run_progress(spark, output_path)
