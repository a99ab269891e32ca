"""Train the purchase model in one run and score newly active users with it in a later one."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tillscope.models.examples import feature_array
from tillscope.models.forest import PurchaseModel
from tillscope.models.selection import Search, TrainingResult, train
from tillscope.operators.cleaning import exclude_purchases
from tillscope.operators.users import active_user_features
from tillscope.storage.store import Table, publish

SCORES = Table(
    "scores",
    "user_id bigint, features array<double>, probability double, prediction int",
)


def train_and_save(
    users: DataFrame,
    model_path: str,
    search_config: Search = Search(),
    browsing_only: bool = False,
) -> TrainingResult:
    """Train a purchase model on labelled ``users`` and save it to a new directory, ``model_path``.

    Set ``browsing_only`` if the features exclude purchase events, so that scoring does the same.
    """
    result = train(users, search_config)
    replace(result.model, browsing_only=browsing_only).save(
        users.sparkSession, model_path
    )
    return result


def score_active_users(
    history: DataFrame, uploads: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Publish the saved model's score for each user in ``uploads``, using their full history."""
    model = PurchaseModel.load(history.sparkSession, model_path)
    if model.browsing_only:
        history = exclude_purchases(history)
        uploads = exclude_purchases(uploads)
    scores = model.score(active_user_features(history, uploads))
    return publish(
        scores.withColumn("features", feature_array(model.features)),
        SCORES,
        output_path,
    )
