"""Distributed ranking and running totals that avoid single-partition windows on large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tillscope.storage.scratch import materialize

_RANGE_COL = "sort_range"

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame, order: Order, sum_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<col>`` and a total ``all_<col>`` for ``sum_cols``.

    Both are computed per ``within`` group. The ``within`` columns must not be null, and ``order``
    must be unique within each group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned into
    similar-sized ranges that are summed independently, and only per-range subtotals are combined.
    Spark samples the range boundaries, so a checkpoint pins them to keep the subtotals and rows
    consistent across task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            _RANGE_COL, spark_partition_id()
        )
    )
    partition_cols = [*within, _RANGE_COL]
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    totals = {}
    for name in sum_cols:
        cumsum = F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        totals[f"running_{name}"] = zeroifnull(f"prior_{name}") + cumsum
        totals[f"all_{name}"] = coalesce(
            f"whole_{name}", F.sum(name).over(_unbounded_frame(window))
        )
    return (
        # Assign one range per task. Hash partitioning would map several range IDs to some tasks.
        partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 1), _RANGE_COL
        )
        .join(
            broadcast(_range_offsets(partitioned, sum_cols, within)),
            partition_cols,
            "left",
        )
        .select(*df.columns, *(total.alias(name) for name, total in totals.items()))
    )


def rank_all(df: DataFrame, order: Order, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number ``position``, ``all_rows`` and running totals of ``sum_cols``."""
    with_totals = running_totals(
        df.withColumn("rows", lit(1)), order, ["rows", *sum_cols]
    )
    return with_totals.withColumnRenamed("running_rows", "position").drop("rows")


def top_k(df: DataFrame, order: Order, k: int, within: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with their ``position``.

    Each task emits only its local top ``k`` per group, so a large group costs no more to shuffle
    than a small one.
    """
    candidates = df if within else df.orderBy(*order).limit(k)
    position = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return candidates.withColumn("position", position).where(col("position") <= k)


def _range_offsets(
    df: DataFrame, sum_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Compute the total before each range and the overall total for groups spanning several ranges.

    Only the first and last group in a range can cross its boundaries, so the result has at most
    two rows per range.
    """
    window = Window.partitionBy(*within).orderBy(_RANGE_COL)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals = df.groupBy(*within, _RANGE_COL).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return subtotals.select(
        *within,
        _RANGE_COL,
        *(
            F.sum(name).over(preceding_frame).alias(f"prior_{name}")
            for name in sum_cols
        ),
        *(
            F.sum(name).over(_unbounded_frame(window)).alias(f"whole_{name}")
            for name in sum_cols
        ),
        count("*").over(_unbounded_frame(window)).alias("ranges"),
    ).where(col("ranges") > 1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
