"""Shuffle partition sizing that keeps task size stable as the input grows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Target number of rows for one task to hold in a hash table or sort.
ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition ``df`` by ``keys`` for a stage that holds up to ``row_count`` rows in total.

    Adaptive query execution sizes tasks by compressed input, which is a poor proxy for memory use,
    and never creates more tasks than the session's shuffle partition count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(row_count / rows_per_task)), *keys)
