"""Build training examples from per-user features, independent of input partitioning.

``randomSplit`` and MLlib both sample per partition, so their results change with file sizes and
cluster size. This module splits on a hash of the user id instead, and partitions and sorts
estimator input deterministically.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    least,
    lit,
    nanvl,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillscope.operators.users import FEATURES, LABEL

SEED = 42
TRAIN_SHARE = 0.8
TRAIN, TEST = "train", "test"

# MLlib rejects NaN and infinite inputs, which a single extreme price in the event log would cause.
MAX_FEATURE_VALUE = 1e300

# Training makes many passes, each with per-task overhead. Partition size therefore grows along
# with partition count, from the initial size up to the maximum.
FIRST_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 500_000


class UntrainableError(ValueError):
    """Raised when the requested model cannot be trained on the given users."""


def feature_array(feature_names: Sequence[str] = FEATURES) -> Column:
    """Return the raw feature values as an array of doubles."""
    return array(*(col(name).cast("double") for name in feature_names))


def to_finite(value: Column) -> Column:
    """Replace NaN with 0 and clip ``value`` to +/- ``MAX_FEATURE_VALUE``."""
    number = nanvl(value.cast("double"), lit(0.0))
    return least(greatest(number, lit(-MAX_FEATURE_VALUE)), lit(MAX_FEATURE_VALUE))


def feature_vector(feature_names: Sequence[str] = FEATURES) -> Column:
    """Assemble the features into an MLlib vector of finite values."""
    return array_to_vector(array(*(to_finite(col(name)) for name in feature_names)))


def uniform_user_hash(salt: str, seed: int = SEED) -> Column:
    """Hash ``user_id`` to a uniform value in [0, 1), independently for each ``salt``."""
    user_hash = xxhash64(lit(salt), lit(seed), "user_id")
    return shiftrightunsigned(user_hash, 11) / 2**53


def with_split(
    users: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column. Assignments are stable as the event log grows."""
    is_training = uniform_user_hash("split", seed) < train_share
    return users.withColumn("split", when(is_training, TRAIN).otherwise(TEST))


def validate_and_count_users(users: DataFrame) -> int:
    """Return the user count after checking that both buyers and non-buyers are present."""
    user_count, buyer_count = users.agg(F.count("*"), count_if(col(LABEL) == 1)).first()
    require_both_labels(user_count, buyer_count)
    return user_count


def require_both_labels(user_count: int, buyer_count: int) -> None:
    """Reject single-class data, which MLlib would silently fit with a perfect score."""
    if not 0 < buyer_count < user_count:
        raise UntrainableError(
            f"a purchase model needs both buyers and non-buyers, but its {user_count} training users "
            f"have one label only ({buyer_count} buyers)"
        )


@contextmanager
def fixed_layout(rows: DataFrame, key: str, count: int) -> Iterator[DataFrame]:
    """Cache ``count`` rows, unique by ``key``, with deterministic partitioning and ordering.

    A partition is therefore recomputed identically after executor loss. Each partition is sorted
    by all columns, from left to right.
    """
    num_partitions = math.ceil(
        max(math.sqrt(count / FIRST_PARTITION_ROWS), count / MAX_PARTITION_ROWS)
    )
    cached_df = (
        rows.repartition(num_partitions, key)
        .sortWithinPartitions(*rows.columns)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
