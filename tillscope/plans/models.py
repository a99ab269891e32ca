"""Purchase model selection, evaluation and scoring."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.recommendations import publish_recommendations
from tillscope.jobs.retraining import ServingModel
from tillscope.jobs.scoring import score_active_users, train_and_save
from tillscope.models import permutation
from tillscope.models.backtest import out_of_time_scores
from tillscope.models.examples import feature_array, with_split
from tillscope.models.logistic import logistic_weights
from tillscope.models.selection import compare_settings, train
from tillscope.operators import users
from tillscope.operators.cleaning import prepare
from tillscope.operators.evaluation import calibration
from tillscope.operators.users import LABEL
from tillscope.plans.inputs import history, uploads
from tillscope.plans.users import (
    leak_free_user_features,
    point_in_time_features,
    user_features,
)
from tillscope.storage.scratch import new_scratch_path


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's feature vector, label and deterministic 80/20 split assignment."""
    users_df = with_split(user_features(spark, data_dir))
    return users_df.select("user_id", feature_array().alias("features"), LABEL, "split")


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four random forest sizes by three-fold cross-validation and flag the best."""
    return compare_settings(user_features(spark, data_dir)).table(spark)


def purchase_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest purchase classifier and evaluate it on held-out users."""
    return train(user_features(spark, data_dir)).evaluation()


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user with the selected random forest and flag held-out users."""
    return train(user_features(spark, data_dir)).predictions()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user features by their importance in the selected random forest."""
    return train(user_features(spark, data_dir)).model.importances(spark)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each browsing feature on held-out users."""
    return permutation.permutation_importance(leak_free_user_features(spark, data_dir))


def leak_free_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users on browsing features only, to avoid target leakage and rank non-buyers."""
    return train(leak_free_user_features(spark, data_dir)).predictions()


def next_period_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's purchase probability for the log's last two weeks from prior events."""
    return train(point_in_time_features(spark, data_dir)).predictions()


def next_period_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare out-of-time predictions with actual purchases in the log's last two weeks."""
    return calibration(out_of_time_scores(history(spark, data_dir)))


def batch_intent_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the selected random forest, then score users active in the uploads."""
    output_dir = new_scratch_path(spark, "scoring")
    train_and_save(user_features(spark, data_dir), f"{output_dir}/model")
    return score_active_users(
        history(spark, data_dir),
        prepare(uploads(spark, data_dir)),
        f"{output_dir}/model",
        output_dir,
    )


def model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving next-period model with a challenger retrained with the uploads."""
    model_dir = new_scratch_path(spark, "serving")
    ServingModel(spark, model_dir).install(point_in_time_features(spark, data_dir))
    combined_df = history(spark, data_dir).unionByName(
        prepare(uploads(spark, data_dir)), allowMissingColumns=True
    )
    return ServingModel(spark, model_dir).retrain(
        users.point_in_time_features(combined_df)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user and flag those they interact with in the uploads."""
    uploads_df = prepare(uploads(spark, data_dir))
    path = new_scratch_path(spark, "recommendations")
    return publish_recommendations(history(spark, data_dir), uploads_df, path)


def logistic_purchase_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the browsing features and return its coefficients."""
    return logistic_weights(leak_free_user_features(spark, data_dir))
