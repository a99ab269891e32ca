import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tillscope.models import selection
from tillscope.models.examples import SEED, fixed_layout
from tillscope.models.forest import ForestParams, as_examples, fit_forest
from tillscope.models.pruning import prune_forest
from tillscope.models.selection import Search, compare_settings
from tillscope.operators.users import FEATURES


@pytest.fixture(scope="module")
def noisy_users(spark):
    feature_cols = {
        name: pmod(xxhash64("user_id", lit(name)), lit(50)) for name in FEATURES
    }
    label_expr = (
        "int(cart_count + view_count > pmod(xxhash64(user_id), 140)) AS purchased"
    )
    return (
        spark.range(3_000)
        .toDF("user_id")
        .withColumns(feature_cols)
        .selectExpr("*", label_expr)
    )


def test_pruned_forest_matches_forest_trained_at_same_depth(spark, noisy_users):
    with fixed_layout(
        as_examples(noisy_users, FEATURES), "user_id", 3_000
    ) as examples_df:
        deep, shallow = (
            fit_forest(examples_df, ForestParams(20, depth), SEED) for depth in (8, 6)
        )
        pruned = prune_forest(spark, deep, 6)
        assert (deep.getMaxDepth(), pruned.getMaxDepth()) == (8, 6)
        assert pruned.totalNumNodes == shallow.totalNumNodes < deep.totalNumNodes
        assert (
            pruned.transform(examples_df).collect()
            == shallow.transform(examples_df).collect()
        )


def test_grid_search_reuses_deepest_fit_and_reports_auc_per_depth(
    noisy_users, monkeypatch
):
    shallow, deep = grid = (ForestParams(4, 2), ForestParams(4, 4))
    shallow_only_aucs = compare_settings(
        noisy_users, Search(grid=(shallow,), folds=2)
    ).fold_aucs
    fitted_params = []

    def fit_forest_spy(examples, setting, seed):
        fitted_params.append(setting)
        return fit_forest(examples, setting, seed)

    monkeypatch.setattr(selection, "fit_forest", fit_forest_spy)
    grid_aucs = compare_settings(noisy_users, Search(grid=grid, folds=2)).fold_aucs
    assert fitted_params == [deep, deep]
    assert shallow_only_aucs[shallow] == grid_aucs[shallow] != grid_aucs[deep]
