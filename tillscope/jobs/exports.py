"""Ingest CSV exports from different tools into one typed table."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.csv import LENIENT_PARSE_OPTIONS, read_interactions
from tillscope.storage.store import Table, publish

RAW_INTERACTIONS = Table(
    "interactions",
    "event_time timestamp_ntz, event_type string, product_id bigint, category_code string, "
    "brand string, price double, user_id bigint",
)


def ingest_exports(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Write all records at ``csv_path`` without cleaning and return the published table.

    Column order may vary between files, and timestamps may use any ISO format. Timestamps with an
    offset are converted to UTC.
    """
    return publish(
        read_interactions(spark, csv_path, notation=LENIENT_PARSE_OPTIONS),
        RAW_INTERACTIONS,
        output_path,
    )
