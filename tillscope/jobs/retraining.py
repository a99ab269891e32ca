"""Champion/challenger retraining: promote a new purchase model only if it performs better."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscope.jobs.scoring import train_and_save
from tillscope.models.examples import TEST
from tillscope.models.forest import PurchaseModel
from tillscope.models.selection import Search
from tillscope.operators.evaluation import area_under_roc
from tillscope.operators.users import LABEL
from tillscope.storage.store import Store, Table

log = logging.getLogger(__name__)

OLD, NEW = "old", "new"

MODEL_COMPARISON = Table(
    "contest",
    "user_id bigint, cutoff_date date, purchased int, split string, "
    "old_probability double, new_probability double",
)


class ServingModel:
    """Retains every model version under ``root`` and tracks which one is serving.

    A model is fully saved before a commit references it, so the last commit points to a complete
    model even if retraining is interrupted. The train/test split is fixed with the first model,
    so no version is trained on the test users.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        return "serving" in Store(self.spark, self.root).progress

    def folder(self) -> str:
        """Return the path of the serving model."""
        return f"{self.root}/{self._open().progress['serving']}"

    def decisions(self) -> list[dict]:
        """Return the model names, AUCs and winner of each retraining run, oldest first."""
        return self._open().progress["decisions"]

    def install(self, users: DataFrame, search_config: Search = Search()) -> None:
        """Train the first model on the labelled ``users`` and register it as the serving model."""
        store = Store(self.spark, self.root)
        if "serving" in store.progress:
            raise FileExistsError(f"{self.root} already has a serving model")
        model_name = _new_model_name(store)
        train_and_save(users, f"{self.root}/{model_name}", search_config)
        store.progress.update(
            serving=model_name, split=_get_split_params(search_config), decisions=[]
        )
        store.commit()

    def retrain(self, users: DataFrame, search_config: Search = Search()) -> DataFrame:
        """Train a challenger on point-in-time ``users`` and return both models' scores for them.

        The challenger is promoted only if its exact ROC AUC on the test users is strictly higher.
        The ``serving_model`` column identifies which model is serving after the comparison.
        """
        store = self._open()
        if store.progress["split"] != _get_split_params(search_config):
            raise ValueError(
                "under another split, the serving model would have seen test users"
            )
        model_names = {OLD: store.progress["serving"], NEW: _new_model_name(store)}
        serving_model = PurchaseModel.load(
            self.spark, f"{self.root}/{model_names[OLD]}"
        )
        result = train_and_save(users, f"{self.root}/{model_names[NEW]}", search_config)

        scored = result.users
        for variant, model in ((OLD, serving_model), (NEW, result.model)):
            scored = model.score(scored).withColumnRenamed(
                "probability", f"{variant}_probability"
            )
        store.replace(MODEL_COMPARISON, scored)

        aucs = _compute_test_aucs(store.read(MODEL_COMPARISON))
        winner = NEW if aucs[NEW] is not None and aucs[NEW] > aucs[OLD] else OLD
        store.progress["decisions"].append(
            {"models": model_names, "areas": aucs, "winner": winner}
        )
        store.progress["serving"] = model_names[winner]
        store.commit()
        log.info("%s: the %s model serves; the areas are %s", self.root, winner, aucs)
        return store.read(MODEL_COMPARISON).withColumn("serving_model", lit(winner))

    def _open(self) -> Store:
        store = Store(self.spark, self.root)
        if "serving" not in store.progress:
            raise FileNotFoundError(f"no model has been installed in {self.root}")
        return store


def _new_model_name(store: Store) -> str:
    return f"models/{store.version + 1:06d}-{uuid.uuid4().hex[:8]}"


def _get_split_params(search_config: Search) -> dict[str, float]:
    return {"train_share": search_config.train_share, "seed": search_config.seed}


def _compute_test_aucs(comparison: DataFrame) -> dict[str, float | None]:
    """Return each model's test ROC AUC. Both are ``None`` if the test set is missing a class."""
    probability_cols = [
        col(f"{variant}_probability").alias(variant) for variant in (OLD, NEW)
    ]
    scores = comparison.where(col("split") == TEST).unpivot(
        LABEL, probability_cols, "side", "probability"
    )
    aucs = area_under_roc(scores, "probability", by=["side"]).select("side", "auc")
    return {OLD: None, NEW: None} | dict(aucs.collect())
