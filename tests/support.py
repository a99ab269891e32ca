"""Helpers for building small DataFrames and comparing results."""

import math
from bisect import bisect_left, bisect_right

import duckdb
from pyspark.sql import DataFrame

from tests.datasets import SCHEMAS, make_arrow_table
from tillscope import schemas
from tillscope.operators.cleaning import prepare
from tillscope.storage.files import SharedPath

# Make Spark plan small inputs as it would large ones: many partitions, shuffle joins.
CLUSTER_PLAN_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_interactions_df(spark, interactions) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("interactions", interactions), schemas.INTERACTIONS
    )


def features(spark, interactions) -> DataFrame:
    return prepare(make_interactions_df(spark, interactions))


def make_upload_df(spark, upload_date, interactions) -> DataFrame:
    rows = [(upload_date, *interaction) for interaction in interactions]
    return spark.createDataFrame(
        make_arrow_table("interaction_uploads", rows), schemas.UPLOADS
    )


def query_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def fetch_duckdb_records(data_dir: str, sql: str) -> list[dict]:
    result = query_duckdb(data_dir, sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_rows_equal(actual, expected) -> None:
    """Assert that DataFrames or iterables of tuples match in any order, within float tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = query_duckdb(data_dir, sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def pairwise_auc(scores, labels) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    concordant_pairs = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return concordant_pairs / (len(positives) * len(negatives))


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def list_checkpoints(spark) -> set[str]:
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return set(SharedPath(spark, checkpoint_dir).names()) if checkpoint_dir else set()


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
