"""Count exact duplicate rows while keeping task size bounded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillscope.operators.sizing import ROWS_PER_TASK, repartition_by_row_count
from tillscope.storage.scratch import Checkpoints

# Rows sampled per task, and the sampled count that marks a hot key (a fifth of a task).
_SAMPLED_PER_TASK, _SAMPLED_IF_HOT = 100, 20

# Maximum number of hot key hashes collected to the driver.
_HOT_KEY_ROWS = 1_000

_HASH_COL = "row_hash"


def deduplicate_with_counts(df: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count``.

    Most event log rows are unique, so map-side aggregation would buffer a task's entire input for
    almost no reduction. Rows are instead repartitioned by hash first, about ``task_rows`` per task.
    Only hot keys, which would cause skew, are aggregated map-side. A sample determines the hot keys
    and partition count. It affects only the execution plan: rows are compared on all columns.
    """
    hashed_df = df.withColumn(_HASH_COL, F.hash(*df.columns))
    fraction = min(1.0, _SAMPLED_PER_TASK / task_rows)
    with Checkpoints() as checkpoints:
        sample_df = checkpoints.keep(
            df.sample(fraction, seed=0).select(F.hash(*df.columns).alias(_HASH_COL))
        )
        hot_keys_df = (
            sample_df.groupBy(_HASH_COL).count().where(col("count") >= _SAMPLED_IF_HOT)
        )
        hot_key_counts = dict(
            hot_keys_df.orderBy(desc("count"), _HASH_COL).take(_HOT_KEY_ROWS)
        )
        estimated_cold_rows = math.ceil(
            (sample_df.count() - sum(hot_key_counts.values())) / fraction
        )
    is_hot = col(_HASH_COL).isin(*hot_key_counts)
    subsets = hashed_df.where(is_hot), repartition_by_row_count(
        hashed_df.where(~is_hot), [_HASH_COL], estimated_cold_rows, task_rows
    )
    hot_df, cold_df = (subset.groupBy(*hashed_df.columns).count() for subset in subsets)
    return cold_df.unionByName(hot_df).drop(_HASH_COL)
