"""Quarantine invalid CSV lines so that they can be fixed at the source."""

from pyspark.sql import DataFrame

from tillscope.operators.csv_quality import find_invalid_lines
from tillscope.storage.store import Table, publish

QUARANTINE = Table(
    "quarantine",
    "line_id bigint, file_name string, line_text string, problems string, dropped boolean",
)


def quarantine_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the invalid ``lines`` with their validation errors and return the published table."""
    return publish(find_invalid_lines(lines), QUARANTINE, output_path)
