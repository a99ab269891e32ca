"""Readers for CSV exports of interactions.

Files are read as lines, and each line is parsed independently against the declared schema. As a
result, large files are splittable, an unmatched quote cannot corrupt later lines, headers are
skipped wherever they appear, and a malformed value nulls one field instead of the whole record.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    nullif,
    raise_error,
    rtrim,
    size,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from tillscope.functions import parsing
from tillscope.schemas import INTERACTIONS
from tillscope.storage.scratch import materialize

HEADER = ",".join(INTERACTIONS.names)


@dataclass(frozen=True)
class Notation:
    """Options for parsing CSV field values.

    ``time_format`` is ``parsing.PLAIN``, ``parsing.ISO`` or a Spark datetime pattern. With
    ``infinite_prices``, ``Infinity`` is accepted as a price instead of treated as malformed.
    """

    time_format: str = parsing.PLAIN
    infinite_prices: bool = False


# Strict matches the shop's own exports; lenient matches common output of other tools, like Spark.
STRICT_PARSE_OPTIONS = Notation()
LENIENT_PARSE_OPTIONS = Notation(parsing.ISO, infinite_prices=True)


def read_interactions(
    spark: SparkSession,
    path: str,
    header: str | None = None,
    notation: Notation = STRICT_PARSE_OPTIONS,
) -> DataFrame:
    """Read the CSV file or directory at ``path`` into one typed, uncleaned row per record.

    Columns are resolved from each file's header, which may reorder them or include extra ones. A
    headerless file uses the other files' column order, or the schema order if no file has a
    header. The job fails if the order is ambiguous or a header is missing a required column.

    Header detection takes an extra scan. If all files share a known ``header``, pass it: only
    exact matches are then skipped as headers, and file contents cannot fail the job.
    """
    lines = _read_lines(spark.read, path)
    return _parse_records(
        split_records(lines, header) if header else _split_by_file_header(lines),
        notation,
    )


def stream_interactions(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    header: str = HEADER,
    notation: Notation = STRICT_PARSE_OPTIONS,
) -> DataFrame:
    """Streaming version of :func:`read_interactions` for files arriving in ``input_dir``.

    There may be no files to inspect at startup, so a non-default ``header`` must be passed in.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_records(
        split_records(_read_lines(reader, input_dir), header), notation
    )


def split_records(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Drop headers and blank lines; add the fields as string columns, plus ``wrong_field_count``.

    Empty and missing fields are null, and extra fields are ignored. Trailing carriage returns in
    ``line_text`` are treated as part of the line terminator.
    """
    column_names = next(csv.reader(header.splitlines()), [])
    _require_all_columns(column_names, "the CSV header")
    positions = [column_names.index(name) for name in INTERACTIONS.names]
    return _split_fields(lines.where(_strip_trailing_cr() != header)).select(
        *lines.columns,
        *_extract_columns(positions),
        (size("fields") != len(column_names)).alias("wrong_field_count"),
    )


def parse_field(name: str, notation: Notation = STRICT_PARSE_OPTIONS) -> Column:
    """Parse a string field from :func:`split_records` to its declared type; null if malformed."""
    match INTERACTIONS[name].dataType:
        case TimestampNTZType():
            return parsing.parse_timestamp(col(name), notation.time_format)
        case LongType():
            return parsing.parse_integer(col(name))
        case DoubleType():
            return parsing.parse_number(col(name), notation.infinite_prices)
    return col(name)


def unpack_archive(
    lines: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Write archived lines as CSV files to a new ``output_dir``, partitioned by ``partition_by``.

    Each export gets a directory of part files, so no single task has to write a large export. The
    directory is named by a hash because an archived name may not be a valid file name.
    """
    partition_columns = [*partition_by, "export"]
    (
        lines.withColumn("export", xxhash64("file_name"))
        .sortWithinPartitions(*partition_columns, "line_id")
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(output_dir)
    )


def _split_by_file_header(lines: DataFrame) -> DataFrame:
    """Like :func:`split_records`, but treat any line with most of the column names as a header."""
    lines = lines.withColumn("file", col("_metadata.file_path"))
    # Cheap prefilter for the exact check: any four column names include one of these substrings.
    is_header_candidate = col("line_text").contains("event_t") | col(
        "line_text"
    ).contains("_id")
    match_count = size(array_intersect("fields", lit(INTERACTIONS.names)))
    is_header = is_header_candidate & (match_count > len(INTERACTIONS) // 2)

    layouts = _get_column_positions(
        _split_fields(lines.where(is_header_candidate)).where(is_header)
    )
    records = _split_fields(lines).where(~is_header)
    distinct_layouts = layouts.select("places").distinct().take(2)
    if len(distinct_layouts) < 2:
        return records.select(
            _extract_columns(
                distinct_layouts[0].places
                if distinct_layouts
                else range(len(INTERACTIONS))
            )
        )

    error_message = concat(
        "file", lit(" has no header, and those of the other files differ")
    )
    positions = coalesce("places", raise_error(error_message))
    # Safe to broadcast: one row per file is smaller than the file listing Spark already holds.
    return records.join(broadcast(layouts), "file", "left").select(
        _extract_columns([positions[i] for i in range(len(INTERACTIONS))])
    )


def _get_column_positions(headers: DataFrame) -> DataFrame:
    """Return the schema columns' field positions (``places``) for each ``file`` with a header."""
    positions = array(
        *(array_position("fields", name) - 1 for name in INTERACTIONS.names)
    )
    layouts = materialize(
        headers.groupBy("file").agg(
            F.min(positions).cast("array<int>").alias("places"),
            (F.min(positions) != F.max(positions)).alias("is_mixed"),
            F.min("fields").alias("names"),
        )
    )
    for invalid_layout in layouts.where(
        col("is_mixed") | (array_min("places") < 0)
    ).take(1):
        if invalid_layout.is_mixed:
            raise ValueError(
                f"{invalid_layout.file} holds headers that order the columns differently"
            )
        _require_all_columns(
            invalid_layout.names, f"the header of {invalid_layout.file}"
        )
    return layouts.select("file", "places")


def _require_all_columns(column_names: Sequence[str], source: str) -> None:
    if missing := [name for name in INTERACTIONS.names if name not in column_names]:
        raise ValueError(f"{source} lacks {', '.join(missing)}: {list(column_names)}")


def _read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    return reader.schema("line_text string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )


def _strip_trailing_cr() -> Column:
    line = col("line_text")
    return when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line)


def _split_fields(lines: DataFrame) -> DataFrame:
    # explode() blocks predicate pushdown, which could otherwise make Spark split a line twice.
    fields = explode(array(parsing.split_csv_fields(_strip_trailing_cr())))
    return lines.where(trim(_strip_trailing_cr()) != "").withColumn("fields", fields)


def _extract_columns(positions: Sequence[int | Column]) -> list[Column]:
    return [
        nullif(get("fields", position), lit("")).alias(name)
        for name, position in zip(INTERACTIONS.names, positions)
    ]


def _parse_records(records: DataFrame, notation: Notation) -> DataFrame:
    return records.select(
        *(parse_field(name, notation).alias(name) for name in INTERACTIONS.names)
    )
