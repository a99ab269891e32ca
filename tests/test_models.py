import math
from collections import Counter
from itertools import combinations
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.datasets import Interaction
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    fetch_duckdb_records,
    features,
    pairwise_auc,
)
from tillscope.jobs.scoring import score_active_users, train_and_save
from tillscope.models.backtest import out_of_time_scores
from tillscope.models.baskets import frequent_brand_sets
from tillscope.models.clusters import rfm_clusters
from tillscope.models.examples import UntrainableError, with_split
from tillscope.models.forest import ForestParams, PurchaseModel, fit_purchase_model
from tillscope.models.logistic import logistic_weights
from tillscope.models.permutation import permutation_importance
from tillscope.models.selection import (
    GRID,
    CrossValidationResult,
    Search,
    compare_settings,
    train,
)
from tillscope.operators.cleaning import prepare
from tillscope.operators.customers import cutoff_date
from tillscope.operators.users import FEATURES
from tillscope.plans import customers, models, streams, users
from tillscope.plans.inputs import COMBINED_SQL, UPLOADS_SQL, history, uploads
from tillscope.sources.literals import create_literal_df
from tillscope.streaming.intent import LiveIntent

SMALL_FOREST = ForestParams(num_trees=3, max_depth=3)
FAST_SEARCH = Search(grid=(SMALL_FOREST,), folds=2)
FEATURE_LIST_SQL = f"[{', '.join(FEATURES)}]::DOUBLE[] AS features"


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("saved") / "model")


@pytest.fixture(scope="module")
def training(spark, medium_dir, model_folder):
    return train_and_save(users.user_features(spark, medium_dir), model_folder)


def assert_beats_baseline(predictions, labelled_users, baseline_feature):
    """Assert test scores are unbiased and their AUC is near or above that of ``baseline_feature``."""
    users_by_id = {user["user_id"]: user for user in labelled_users}
    assert_rows_equal(
        [(row.user_id, row.purchased) for row in predictions],
        [(user["user_id"], user["purchased"]) for user in labelled_users],
    )
    assert all(row.prediction == (row.probability > 0.5) for row in predictions)
    test_rows = [row for row in predictions if row.split == "test"]
    labels = [row.purchased for row in test_rows]
    scores = [row.probability for row in test_rows]
    baseline_scores = [users_by_id[row.user_id][baseline_feature] for row in test_rows]
    assert pairwise_auc(scores, labels) >= pairwise_auc(baseline_scores, labels) - 0.02
    assert fmean(scores) == pytest.approx(fmean(labels), abs=0.02 + len(labels) ** -0.5)


def test_split_preserves_user_features(spark, awkward_dir):
    sql = f"SELECT user_id, {FEATURE_LIST_SQL}, purchased FROM ({users.USER_FEATURES_SQL})"
    assert_matches_sql(
        models.train_test_split(spark, awkward_dir).drop("split"), awkward_dir, sql
    )


def test_split_is_80_20_and_deterministic_per_user(spark):
    users_df = spark.range(0, 400_000, 10).toDF("user_id")
    split_by_user = dict(with_split(users_df).collect())
    assert Counter(split_by_user.values())["train"] == pytest.approx(32_000, abs=400)
    subset_df = with_split(users_df.where("user_id > 1000").repartition(7))
    assert dict(subset_df.collect()).items() <= split_by_user.items()


def test_grid_search_evaluates_all_params_on_every_fold(spark, training):
    rows = training.comparison.table(spark).collect()
    assert [(row.num_trees, row.max_depth) for row in rows] == [
        (20, 6),
        (20, 8),
        (30, 6),
        (30, 8),
    ]
    assert all(len(set(row.fold_aucs)) == 3 for row in rows)
    assert all(row.mean_auc == fmean(row.fold_aucs) for row in rows)
    (best,) = (row for row in rows if row.is_best)
    assert best.mean_auc == max(row.mean_auc for row in rows)
    forest = training.model.forest
    assert (forest.getNumTrees, forest.getMaxDepth()) == (
        best.num_trees,
        best.max_depth,
    )
    assert sum(len(row.fold_aucs) for row in rows) == Search().fits == 12


def test_model_queries_match_training_result(spark, training, medium_dir):
    assert_rows_equal(
        models.cv_results(spark, medium_dir), training.comparison.table(spark)
    )
    assert_rows_equal(
        models.purchase_model_training(spark, medium_dir), training.evaluation()
    )
    assert_rows_equal(
        models.model_predictions(spark, medium_dir), training.predictions()
    )
    assert_rows_equal(
        models.feature_importance(spark, medium_dir), training.model.importances(spark)
    )


def test_all_grid_params_meet_cart_rate_baseline_within_tolerance(
    spark, training, medium_dir
):
    baseline_result = query_duckdb(
        medium_dir, f"SELECT cart_rate, purchased FROM ({users.USER_FEATURES_SQL})"
    )
    min_auc = pairwise_auc(*zip(*baseline_result.fetchall())) - 0.02
    assert all(
        row.mean_auc >= min_auc for row in training.comparison.table(spark).collect()
    )


def test_single_class_fold_gets_chance_auc_and_is_logged(spark, caplog):
    train_df = with_split(spark.range(60).toDF("user_id")).where("split = 'train'")
    is_buyer = col("user_id") == train_df.first().user_id
    columns = dict.fromkeys(FEATURES, col("user_id")) | {
        "purchased": is_buyer.cast("int")
    }
    (fold_aucs,) = compare_settings(
        train_df.withColumns(columns), FAST_SEARCH
    ).fold_aucs.values()
    assert 0.5 in fold_aucs and "hold one label only" in caplog.text


def test_batch_scoring_covers_active_users_and_meets_baseline_auc(spark, medium_dir):
    scores = models.batch_intent_scoring(spark, medium_dir).collect()
    sql = f"SELECT user_id FROM {COMBINED_SQL} WHERE event_type = 'purchase'"
    buyers = {row["user_id"] for row in fetch_duckdb_records(medium_dir, sql)}
    labels = [row.user_id in buyers for row in scores]
    min_auc = pairwise_auc([row.features[-1] for row in scores], labels) - 0.02
    assert pairwise_auc([row.probability for row in scores], labels) >= min_auc
    active_users = query_duckdb(
        medium_dir, f"SELECT DISTINCT user_id FROM {UPLOADS_SQL}"
    ).fetchall()
    assert_rows_equal([(row.user_id,) for row in scores], active_users)


def test_auc_tie_selects_cheaper_forest():
    fold_aucs = dict(zip(reversed(GRID), ([0.9], [0.9], [0.9], [0.8])))
    assert CrossValidationResult(fold_aucs).best == (20, 8)


def test_forest_meets_cart_rate_baseline_on_test_split(training, medium_dir):
    labelled_users = fetch_duckdb_records(medium_dir, users.USER_FEATURES_SQL)
    assert_beats_baseline(training.predictions().collect(), labelled_users, "cart_rate")


@pytest.mark.parametrize(
    ("query", "sql", "baseline"),
    [
        (
            models.leak_free_purchase_model,
            users.LEAK_FREE_USER_FEATURES_SQL,
            "cart_rate",
        ),
        (
            models.next_period_purchase_model,
            users.POINT_IN_TIME_FEATURES_SQL,
            "total_events",
        ),
    ],
    ids=["browsing", "next period"],
)
def test_leak_free_models_meet_baseline(spark, sample_root, query, sql, baseline):
    data_dir = str(sample_root / "sf0.1")
    assert_beats_baseline(
        query(spark, data_dir).collect(), fetch_duckdb_records(data_dir, sql), baseline
    )


def test_out_of_time_purchase_rate_is_higher_in_upper_score_bands(spark, medium_dir):
    labelled_users = fetch_duckdb_records(medium_dir, users.POINT_IN_TIME_FEATURES_SQL)
    bands = sorted(models.next_period_calibration(spark, medium_dir).collect())
    assert sum(band.users for band in bands) == len(labelled_users)
    assert sum(band.buyers for band in bands) == sum(
        user["purchased"] for user in labelled_users
    )
    lowest_band, *upper_bands = bands
    upper_pct = (
        100
        * sum(band.buyers for band in upper_bands)
        / sum(band.users for band in upper_bands)
    )
    assert upper_pct > 2 * lowest_band.actual_pct


def test_out_of_time_scores_have_no_leakage_from_label_window(spark, medium_dir):
    events_df = history(spark, medium_dir)
    in_label_window = col("event_date") > cutoff_date(events_df, 14)
    altered_event_type = when(in_label_window, "purchase").otherwise(col("event_type"))
    original_scores_df, altered_scores_df = (
        out_of_time_scores(df, setting=SMALL_FOREST).select("user_id", "probability")
        for df in (events_df, events_df.withColumn("event_type", altered_event_type))
    )
    assert_rows_equal(original_scores_df, altered_scores_df)


def test_streaming_intent_scores_beat_event_count_baseline(spark, medium_dir):
    scores = streams.stream_intent_scoring(spark, medium_dir).collect()
    sql = f"SELECT user_id FROM {UPLOADS_SQL} WHERE event_type = 'purchase'"
    buyers = {row["user_id"] for row in fetch_duckdb_records(medium_dir, sql)}
    labels = [row.user_id in buyers for row in scores]
    baseline_auc = pairwise_auc([row.total_events for row in scores], labels)
    assert pairwise_auc([row.probability for row in scores], labels) > baseline_auc


def test_evaluation_metrics_match_predictions(training):
    predictions = training.predictions().collect()
    test_rows = [row for row in predictions if row.split == "test"]
    confusion = Counter((row.purchased, row.prediction) for row in test_rows)
    tp = confusion[1, 1]
    fp = confusion[0, 1]
    fn = confusion[1, 0]
    tn = confusion[0, 0]
    expected = (
        *(len(predictions), sum(row.purchased for row in predictions)),
        *(len(predictions) - len(test_rows), len(test_rows)),
        *training.comparison.best,
        *(tp, fp, fn, tn),
        pairwise_auc(
            [row.probability for row in test_rows], [row.purchased for row in test_rows]
        ),
        *(
            (tp + tn) / len(test_rows),
            tp / (tp + fp),
            tp / (tp + fn),
            2 * tp / (2 * tp + fp + fn),
        ),
    )
    assert_rows_equal(training.evaluation(), [expected])


def test_only_predictive_feature_has_importance(spark):
    constant_cols = {name: lit(1) for name in FEATURES}
    signal_cols = {"cart_count": col("user_id") % 2, "purchased": col("user_id") % 2}
    labelled_df = (
        spark.range(200).toDF("user_id").withColumns(constant_cols | signal_cols)
    )
    model = fit_purchase_model(labelled_df, ForestParams(num_trees=20, max_depth=2))
    ranking = ["cart_count", *(name for name in FEATURES if name != "cart_count")]
    assert_rows_equal(
        model.importances(spark),
        [(name, float(rank == 1), rank) for rank, name in enumerate(ranking, start=1)],
    )


def test_permutation_reduces_auc_only_for_predictive_feature(spark):
    constant_cols = {name: lit(1) for name in FEATURES}
    varying_cols = {
        "cart_count": col("user_id") % 2,
        "max_price": F.hash("user_id"),
        "avg_price": when(col("user_id") % 7 == 0, math.nan).otherwise(math.inf),
        "purchased": col("user_id") % 2,
    }
    labelled_df = (
        spark.range(5000).toDF("user_id").withColumns(constant_cols | varying_cols)
    )
    auc_drops = dict(
        permutation_importance(labelled_df).select("feature", "auc_drop").collect()
    )
    assert auc_drops.pop("cart_count") == pytest.approx(0.5, abs=0.06)
    assert len(auc_drops) == 8 and all(abs(drop) < 0.001 for drop in auc_drops.values())


def test_permutation_auc_drop_is_relative_to_unpermuted_baseline(spark, awkward_dir):
    labelled_df = with_split(users.leak_free_user_features(spark, awkward_dir))
    model = fit_purchase_model(labelled_df.where("split = 'train'"), GRID[0])
    test_scores_df = model.score(labelled_df.where("split = 'test'")).select(
        "probability", "purchased"
    )
    baseline_auc = pairwise_auc(*zip(*test_scores_df.collect()))
    actual_df = models.permutation_importance(spark, awkward_dir).selectExpr(
        "feature", "auc + auc_drop"
    )
    assert_rows_equal(actual_df, [(name, baseline_auc) for name in FEATURES])


def test_training_is_independent_of_test_labels_and_partitioning(
    spark, set_conf, awkward_dir
):
    labelled_df = users.user_features(spark, awkward_dir)
    first_run = train(labelled_df, FAST_SEARCH)
    set_conf("spark.sql.shuffle.partitions", 3)
    label = col("purchased")
    flipped_label = when(col("split") == "test", 1 - label).otherwise(label)
    second_run = train(
        with_split(labelled_df).withColumn("purchased", flipped_label).repartition(7),
        FAST_SEARCH,
    )
    assert first_run.comparison == second_run.comparison
    scores = [
        sorted(run.predictions().drop("purchased").collect())
        for run in (first_run, second_run)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    "fit",
    [
        train,
        compare_settings,
        logistic_weights,
        lambda df: fit_purchase_model(df, GRID[0]),
    ],
)
@pytest.mark.parametrize("condition", ["purchased = 0", "purchased = 1", "false"])
def test_training_rejects_single_class_or_empty_input(spark, small_dir, fit, condition):
    with pytest.raises(UntrainableError, match="one label only"):
        fit(users.user_features(spark, small_dir).where(condition))


def test_scoring_works_in_session_with_observed_metrics(spark, small_dir):
    labelled_df = users.user_features(spark.newSession(), small_dir)
    labelled_df.observe(Observation(), count("*")).collect()
    scores = fit_purchase_model(labelled_df, SMALL_FOREST).score(labelled_df).collect()
    assert all(0 <= row.probability <= 1 for row in scores)


def test_saved_model_preserves_feature_order(spark, small_dir, tmp_path):
    labelled_df = users.user_features(spark, small_dir)
    model = fit_purchase_model(
        labelled_df, SMALL_FOREST, ["cart_rate", "max_price", "total_events"]
    )
    model.save(spark, str(tmp_path))
    assert_rows_equal(
        PurchaseModel.load(spark, str(tmp_path)).score(labelled_df),
        model.score(labelled_df),
    )


def test_active_users_are_scored_on_history_and_uploads(
    spark, training, medium_dir, model_folder, tmp_path
):
    uploads_df = prepare(uploads(spark, medium_dir))
    scores_df = score_active_users(
        history(spark, medium_dir), uploads_df, model_folder, str(tmp_path)
    )
    sql = f"""
        SELECT user_id, {FEATURE_LIST_SQL} FROM (
            SELECT user_id, {users.NINE_FEATURES_SQL} FROM {COMBINED_SQL}
            GROUP BY user_id HAVING count(upload_date) > 0)"""
    assert_matches_sql(scores_df.select("user_id", "features"), medium_dir, sql)
    feature_cols = {name: col("features")[index] for index, name in enumerate(FEATURES)}
    rescored_df = training.model.score(
        scores_df.select("user_id", "features").withColumns(feature_cols)
    )
    assert_rows_equal(scores_df, rescored_df.select(scores_df.columns))


def test_browsing_only_model_scoring_excludes_purchase_events(
    spark, small_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    labelled_df = users.leak_free_user_features(spark, small_dir)
    train_and_save(labelled_df, model_dir, FAST_SEARCH, browsing_only=True)
    events_df = features(
        spark, [Interaction(), Interaction(event_type="purchase", price=900.0)]
    )
    (scored_row,) = score_active_users(
        events_df, events_df, model_dir, str(tmp_path)
    ).collect()
    feature_values = dict(zip(FEATURES, scored_row.features))
    assert (feature_values["total_events"], feature_values["max_price"]) == (2, 10)


@pytest.mark.usefixtures("training")
def test_live_intent_requires_browsing_only_model(spark, model_folder):
    table = LiveIntent(spark, str(Path(model_folder).parent))
    with pytest.raises(ValueError, match="fitted on browsing features"):
        table.model.score(spark.range(1))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_logistic_weights_converge_to_minimum_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_users = fetch_duckdb_records(data_dir, users.LEAK_FREE_USER_FEATURES_SQL)
    x = np.array(
        [
            [math.log1p(max(user[name], 0)) for name in FEATURES] + [1]
            for user in labelled_users
        ]
    )
    y = np.array([user["purchased"] for user in labelled_users])
    penalty = np.array([0.005] * len(FEATURES) + [0])

    def objective(weights):
        return (
            np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))
            + penalty @ weights**2
        )

    optimal_weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ optimal_weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(2 * penalty)
        optimal_weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + 2 * penalty * optimal_weights
        )

    rows = models.logistic_purchase_baseline(spark, data_dir).collect()
    assert [row.term for row in rows] == [*FEATURES, "intercept"]
    assert {row.users for row in rows} == {len(y)}
    assert (
        objective(np.array([row.weight for row in rows])) - objective(optimal_weights)
        < 1e-5
    )


def test_rfm_clusters_assign_buyers_to_nearest_centroid(spark, medium_dir):
    rows = customers.rfm_clusters(spark, medium_dir).collect()
    segments_df = customers.rfm_segments(spark, medium_dir)
    assert_rows_equal(
        [row[:-1] for row in rows], segments_df.where("recency IS NOT NULL")
    )
    assert_rows_equal(rows, rfm_clusters(segments_df.repartition(5)))

    assignments, spend = (
        np.array([row[name] for row in rows]) for name in ("cluster", "monetary")
    )
    points = np.array(
        [
            [row.recency, np.log(row.frequency), np.log1p(max(row.monetary, 0))]
            for row in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[assignments == cluster_id].mean(axis=0) for cluster_id in range(1, 5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
    assert np.mean(nearest == assignments) >= 0.995
    mean_spend = [spend[assignments == cluster_id].mean() for cluster_id in range(1, 5)]
    assert mean_spend == sorted(mean_spend, reverse=True)


@pytest.mark.parametrize(
    ("spends", "clusters"),
    [
        ([math.inf, math.nan], {}),
        ([0.1] * 7, {0.1: 1}),
        ([-5.0, 0.0, 9.0], {9.0: 1, 0.0: 2, -5.0: 2}),
        ([1.0] * 50 + [1.01, 1.02, 1e9], {1e9: 1, 1.02: 2, 1.01: 3, 1.0: 4}),
    ],
)
def test_rfm_clusters_handle_few_distinct_points(spark, spends, clusters):
    rows = [(3, 1, spend) for spend in spends]
    buyers_df = create_literal_df(
        spark, rows, "recency int, frequency bigint, monetary double"
    )
    assert_rows_equal(
        rfm_clusters(buyers_df).select("monetary", "cluster").distinct(),
        clusters.items(),
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    baskets = [list("abcd")] * 3 + [list("abe")] * 2 + [list("cf"), ["g"]]
    events = [
        Interaction(event_type="purchase", brand=brand, user_id=user)
        for user, basket in enumerate([*baskets, []])
        for brand in [*basket, *basket, None, "unknown"]
    ]
    itemset_counts = Counter(
        s for basket in baskets for n in range(1, 5) for s in combinations(basket, n)
    )
    assert_rows_equal(
        frequent_brand_sets(features(spark, events), min_buyers=3),
        [
            (list(s), len(s), n, n / len(baskets))
            for s, n in itemset_counts.items()
            if n >= 3
        ],
    )


def test_frequent_itemsets_handle_basket_with_thousands_of_brands(spark):
    brands = [f"brand {number}" for number in range(3000)]
    large_basket = [(-1, brand) for brand in brands]
    purchases = [*enumerate(brands), *large_basket, (0, brands[1]), (2, brands[3])]
    events = [
        Interaction(event_type="purchase", brand=brand, user_id=user)
        for user, brand in purchases
    ]
    itemsets_df = frequent_brand_sets(
        features(spark, events), min_buyers=2, one_in=10_000
    )
    assert_rows_equal(itemsets_df.groupBy("set_size").count(), [(1, 3000), (2, 2)])
