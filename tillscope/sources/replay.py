"""Replay a stored table through a streaming job, for example to backfill a new live table.

Rows are staged unchanged and moved to the job's input directory in a few chunks. Each generator
yields the stream after every chunk, so the job can process it before the next one arrives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, isnull, lit, unix_date, when
from pyspark.sql.types import StructType

from tillscope.sources import csv
from tillscope.storage.files import SharedPath
from tillscope.storage.scratch import new_scratch_path
from tillscope.threads import run_concurrently

NUM_CHUNKS = 3

_CHUNK_COLUMN = "instalment"


def stream_parquet(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def assign_chunk_number(df: DataFrame, sort_key: Column, num_chunks: int) -> Column:
    """Assign zero-based chunk numbers by ranges of the numeric ``sort_key``; nulls go in chunk 0.

    Each chunk has roughly the same number of distinct keys, and equal keys always share a chunk.
    """
    boundaries = _compute_chunk_boundaries(df, sort_key, num_chunks)
    return sum(
        (when(sort_key > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )


def replay_by_day(
    df: DataFrame, date_column: str, num_chunks: int = NUM_CHUNKS
) -> Iterator[DataFrame]:
    """Replay ``df`` as Parquet files, in chunks ordered by the date or timestamp ``date_column``.

    Each chunk is written as a filtered copy, so tasks do not buffer rows. A single write
    partitioned by chunk would first sort each task's entire input.
    """
    spark = df.sparkSession
    replay_dir = SharedPath(spark, new_scratch_path(spark, "replay"))
    date = col(date_column).cast("date")
    boundaries = _compute_chunk_boundaries(df, unix_date(date), num_chunks)
    end_dates = [date_from_unix_date(lit(int(boundary))) for boundary in boundaries]
    lower_filters = [lit(True), *(date > end for end in end_dates)]
    upper_filters = [
        *(isnull(date_column) | (date <= end) for end in end_dates),
        lit(True),
    ]

    def stage_chunk(chunk_number: int) -> None:
        chunk_df = df.where(lower_filters[chunk_number] & upper_filters[chunk_number])
        if not chunk_df.isEmpty():
            chunk_df.write.parquet(
                f"{replay_dir}/waiting/{_CHUNK_COLUMN}={chunk_number}"
            )

    run_concurrently(
        spark, [partial(stage_chunk, i) for i in range(len(lower_filters))]
    )
    for input_dir in _deliver_chunks(replay_dir):
        yield stream_parquet(spark, input_dir, df.schema)


def replay_csv_exports(
    lines: DataFrame, num_chunks: int = NUM_CHUNKS
) -> Iterator[DataFrame]:
    """Replay archived lines as CSV files, keeping each export within a single chunk."""
    spark = lines.sparkSession
    replay_dir = SharedPath(spark, new_scratch_path(spark, "replay"))
    chunk_number = assign_chunk_number(lines, F.hash("file_name"), num_chunks)
    csv.unpack_archive(
        lines.withColumn(_CHUNK_COLUMN, chunk_number),
        f"{replay_dir}/waiting",
        [_CHUNK_COLUMN],
    )
    for input_dir in _deliver_chunks(replay_dir):
        yield csv.stream_interactions(spark, input_dir)


def _compute_chunk_boundaries(
    df: DataFrame, sort_key: Column, num_chunks: int
) -> list[float]:
    """Return the inclusive upper bound of every chunk but the last; empty if all keys are null."""
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    distinct_keys = df.select(sort_key.alias("position")).distinct()
    return distinct_keys.approxQuantile("position", probabilities, relativeError=0.001)


def _deliver_chunks(replay_dir: SharedPath) -> Iterator[str]:
    staging_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    for chunk_number in sorted(
        int(name.partition("=")[2]) for name in staging_dir.names()
    ):
        (staging_dir / f"{_CHUNK_COLUMN}={chunk_number}").move_to(
            input_dir / f"delivery-{chunk_number}"
        )
        yield str(input_dir)
