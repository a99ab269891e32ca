"""Random forest model that predicts purchases from user features."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.models.examples import (
    SEED,
    validate_and_count_users,
    feature_vector,
    fixed_layout,
)
from tillscope.operators.users import FEATURES, LABEL
from tillscope.sources.literals import create_literal_df
from tillscope.storage.files import SharedPath
from tillscope.storage.scratch import materialize

# A user is predicted to buy when their probability exceeds this.
DECISION_THRESHOLD = 0.5

_VECTOR_COL = "feature_vector"
_PROBABILITY_COL = "class_probabilities"


class ForestParams(NamedTuple):
    """Random forest hyperparameters. Instances sort from cheapest to most expensive."""

    num_trees: int
    max_depth: int


# Hyperparameters used when fitting without a grid search.
DEFAULT_FOREST = ForestParams(num_trees=20, max_depth=6)


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted forest, its feature order, and whether the features exclude purchase events."""

    forest: RandomForestClassificationModel
    features: tuple[str, ...] = FEATURES
    browsing_only: bool = False

    def score(self, users: DataFrame) -> DataFrame:
        """Add ``probability`` and the 0/1 ``prediction`` to a batch or stream of user features."""
        vectors = users.withColumn(_VECTOR_COL, feature_vector(self.features))
        return (
            self.forest.transform(vectors)
            .withColumn("probability", vector_to_array(_PROBABILITY_COL)[1])
            .withColumn(
                "prediction", (col("probability") > DECISION_THRESHOLD).cast("int")
            )
            .drop(_VECTOR_COL, _PROBABILITY_COL)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalised impurity-based feature importances, ranked from 1."""
        scores = dict(
            zip(self.features, self.forest.featureImportances.toArray().tolist())
        )
        ranked_features = sorted(self.features, key=lambda name: -scores[name])
        rows = (
            (name, scores[name], rank)
            for rank, name in enumerate(ranked_features, start=1)
        )
        return create_literal_df(
            spark, rows, "feature string, importance double, position int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. ``inputs.json`` is written last to mark completion."""
        self.forest.write().session(spark).save(f"{path}/forest")
        metadata = {"features": self.features, "browsing_only": self.browsing_only}
        SharedPath(spark, f"{path}/inputs.json").write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PurchaseModel:
        """Load a model written by :meth:`save`."""
        metadata = json.loads(SharedPath(spark, f"{path}/inputs.json").read_text())
        forest = (
            RandomForestClassificationModel.read().session(spark).load(f"{path}/forest")
        )
        return cls(forest, tuple(metadata["features"]), metadata["browsing_only"])


def fit_purchase_model(
    users: DataFrame,
    params: ForestParams,
    feature_names: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> PurchaseModel:
    """Fit one forest with the given hyperparameters on all labelled ``users``."""
    users = materialize(users)
    with fixed_layout(
        as_examples(users, feature_names), "user_id", validate_and_count_users(users)
    ) as train_df:
        return PurchaseModel(fit_forest(train_df, params, seed), tuple(feature_names))


def as_examples(
    users: DataFrame, feature_names: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Convert users to training examples for :func:`fit_forest`.

    The vector is the first column so that ``fixed_layout`` sorts by it: adjacent rows then take the
    same branches, and training is about a third faster. The label metadata saves MLlib one pass per
    fit to count the classes.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return users.select(
        feature_vector(feature_names).alias(_VECTOR_COL),
        "user_id",
        col(LABEL).cast("double").alias(LABEL, metadata=label_metadata),
        *extra_cols,
    )


def fit_forest(
    examples: DataFrame, params: ForestParams, seed: int
) -> RandomForestClassificationModel:
    """Fit a forest on the output of :func:`as_examples`."""
    estimator = RandomForestClassifier(
        featuresCol=_VECTOR_COL,
        labelCol=LABEL,
        probabilityCol=_PROBABILITY_COL,
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        seed=seed,
    )
    # Copying drops the training summary. It references the SparkSession, which cannot always be
    # serialized along with the model into scoring tasks.
    return estimator.fit(examples).copy().setPredictionCol("").setRawPredictionCol("")


def forest_auc(forest: RandomForestClassificationModel, examples: DataFrame) -> float:
    """Compute the exact ROC AUC on ``examples``, which must contain both classes."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=_PROBABILITY_COL, labelCol=LABEL, numBins=0
    )
    return evaluator.evaluate(forest.transform(examples))
