"""Run NumPy and Arrow functions inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.llm.arrays import find_run_offsets
from tillscope.storage.files import SharedPath
from tillscope.storage.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# One output batch of a step function: an array or list for each column of the output schema.
Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | Sequence]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    rows: DataFrame, step: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``step`` to the non-empty Arrow batches of each partition."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in step(batch for batch in batches if batch.num_rows):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``step`` to each group. The caller must bound the group size."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        tables = [_to_arrow_table(columns, arrow_schema) for columns in step(group)]
        return pa.concat_tables(tables) if tables else arrow_schema.empty_table()

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_values(
    spark: SparkSession, step: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Wrap ``step`` in an Arrow UDF that maps each value to a struct with the given ``schema``."""
    _ship_package(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_values(values: pa.Array) -> pa.Array:
        return (
            _to_arrow_table(step(values), arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each filter on its result.
    return arrow_udf(process_values, return_type).asNondeterministic()


def rebatch_by_bytes(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, ending each at the row where ``column`` reaches ``target_bytes``.

    Each row adds eight bytes of overhead, so tables of empty values are also bounded.
    """
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 8, dtype=np.int64
        )
        start = consumed_bytes = 0
        while start < len(end_offsets):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(end_offsets),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric ``keys`` into tables of about ``rows`` rows, keeping groups whole.

    This lets one call process many small groups, where per-group call overhead would dominate.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffered_rows += batch.num_rows
        last_group_start = find_run_offsets(*(batch[key].to_numpy() for key in keys))[
            -2
        ]
        if buffered_rows >= rows and last_group_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = [batch.slice(last_group_start)]
            buffered_rows = batch.num_rows - last_group_start
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    return pa.table(
        dict(zip(arrow_schema.names, columns, strict=True)), schema=arrow_schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so it does not have to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = new_scratch_path(spark, "code") + ".zip"
        SharedPath(spark, archive_path).write_bytes(archive.getvalue())
        spark.sparkContext.addPyFile(archive_path)
    _contexts_with_package.add(spark.sparkContext)
