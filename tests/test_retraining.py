import pytest
from pyspark.sql.functions import col, expr, floor, lit

from tests.datasets import Interaction, write_tables
from tests.support import (
    assert_rows_equal,
    query_duckdb,
    fetch_duckdb_records,
    pairwise_auc,
)
from tillscope.jobs.retraining import ServingModel
from tillscope.models.examples import UntrainableError, with_split
from tillscope.models.forest import ForestParams, PurchaseModel
from tillscope.models.selection import Search
from tillscope.operators.users import FEATURES
from tillscope.plans import models, users
from tillscope.storage.store import Store

FAST_SEARCH = Search(grid=(ForestParams(num_trees=5, max_depth=2),), folds=2)


def make_labelled_users(spark, label_expr):
    """Create users whose ``purchased`` label equals ``label_expr``, a feature name or SQL expression."""
    varying_cols = {
        "cart_count": col("user_id") % 2,
        "view_count": floor(col("user_id") / 2) % 2,
    }
    return (
        spark.range(400)
        .toDF("user_id")
        .withColumns(dict.fromkeys(FEATURES, lit(1)) | varying_cols)
        .selectExpr(
            "*", "DATE '2024-03-04' AS cutoff_date", f"int({label_expr}) AS purchased"
        )
    )


@pytest.fixture
def serving(spark, tmp_path):
    model = ServingModel(spark, str(tmp_path))
    model.install(make_labelled_users(spark, "cart_count"), FAST_SEARCH)
    return model


def test_retrain_promotes_only_strictly_better_model_and_retains_all_versions(
    spark, serving
):
    initial_model_dir = serving.folder()
    assert (
        serving.retrain(make_labelled_users(spark, "cart_count"), FAST_SEARCH)
        .first()
        .serving_model
        == "old"
    )
    assert serving.folder() == initial_model_dir
    assert (
        serving.retrain(make_labelled_users(spark, "view_count"), FAST_SEARCH)
        .first()
        .serving_model
        == "new"
    )
    tie, promotion = serving.decisions()
    assert (
        tie["areas"] == {"old": 1, "new": 1}
        and promotion["areas"]["old"] < promotion["areas"]["new"] == 1
    )
    assert serving.folder().endswith(promotion["models"]["new"])
    for name in {*tie["models"].values(), *promotion["models"].values()}:
        assert PurchaseModel.load(spark, f"{serving.root}/{name}").features == FEATURES


def test_retrain_keeps_old_model_when_test_split_has_single_class(spark, serving):
    drifted_df = with_split(make_labelled_users(spark, "view_count"))
    no_test_buyers_df = drifted_df.withColumn(
        "purchased", expr("if(split = 'test', 0, purchased)")
    )
    assert (
        serving.retrain(no_test_buyers_df, FAST_SEARCH).first().serving_model == "old"
    )
    assert serving.decisions()[0]["areas"] == {"old": None, "new": None}


def test_failed_retrain_leaves_state_unchanged(spark, serving, monkeypatch):
    initial_model_dir = serving.folder()
    drifted_df = make_labelled_users(spark, "view_count")
    with pytest.raises(UntrainableError):
        serving.retrain(make_labelled_users(spark, "0"), FAST_SEARCH)
    with pytest.raises(ValueError, match="another split"):
        serving.retrain(drifted_df, Search(seed=7))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "commit", lambda _: 1 / 0)
        serving.retrain(drifted_df, FAST_SEARCH)
    assert (serving.folder(), serving.decisions()) == (initial_model_dir, [])
    assert serving.retrain(drifted_df, FAST_SEARCH).first().serving_model == "new"


def test_retraining_query_compares_models_on_current_test_split(
    spark, medium_dir, tmp_path
):
    columns = ", ".join(Interaction._fields)
    union_sql = f"SELECT {columns} FROM interactions UNION ALL SELECT {columns} FROM interaction_uploads"
    current_dir = write_tables(
        tmp_path, interactions=query_duckdb(medium_dir, union_sql).fetchall()
    )
    current_users = fetch_duckdb_records(current_dir, users.POINT_IN_TIME_FEATURES_SQL)

    rows = models.model_retraining(spark, medium_dir).collect()
    expected = [
        (user["user_id"], user["cutoff_date"], user["purchased"])
        for user in current_users
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    test_rows = [row for row in rows if row.split == "test"]
    old_auc, new_auc = (
        pairwise_auc(
            [row[name] for row in test_rows], [row.purchased for row in test_rows]
        )
        for name in ("old_probability", "new_probability")
    )
    assert min(old_auc, new_auc) > 0.6
    assert {row.serving_model for row in rows} == {
        "new" if new_auc > old_auc else "old"
    }
