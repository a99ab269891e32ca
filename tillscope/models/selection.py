"""Tune the purchase model by cross-validation and evaluate it on held-out users."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from tillscope.models import examples as ex
from tillscope.models.forest import (
    ForestParams,
    PurchaseModel,
    as_examples,
    fit_forest,
    forest_auc,
)
from tillscope.models.pruning import prune_forest
from tillscope.operators.evaluation import area_under_roc, classification_metrics
from tillscope.operators.joins import attach_row
from tillscope.operators.users import FEATURES, LABEL
from tillscope.sources.literals import create_literal_df
from tillscope.storage.scratch import materialize
from tillscope.threads import run_concurrently

log = logging.getLogger(__name__)

# Hyperparameter grid: 20 or 30 trees of depth 6 or 8.
GRID = tuple(
    ForestParams(num_trees, depth) for num_trees in (20, 30) for depth in (6, 8)
)

# Fallback for single-class folds, where AUC is undefined.
CHANCE_AUC = 0.5

# Beyond this many queued tasks per core, additional concurrent fits would only wait.
_TASKS_PER_CORE = 6


@dataclass(frozen=True)
class Search:
    """Grid search configuration. Up to ``parallelism`` forests are fitted concurrently."""

    grid: tuple[ForestParams, ...] = GRID
    folds: int = 3
    features: tuple[str, ...] = FEATURES
    train_share: float = ex.TRAIN_SHARE
    seed: int = ex.SEED
    parallelism: int = 12

    @property
    def fits(self) -> int:
        """The number of forests evaluated during cross-validation."""
        return len(self.grid) * self.folds


@dataclass(frozen=True)
class CrossValidationResult:
    """Per-fold ROC AUC for each parameter combination."""

    fold_aucs: dict[ForestParams, list[float]]

    @property
    def best(self) -> ForestParams:
        """The parameters with the highest mean AUC; ties go to the cheaper forest."""
        return max(
            sorted(self.fold_aucs), key=lambda params: fmean(self.fold_aucs[params])
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results with one row per parameter combination."""
        rows = (
            (*params, aucs, fmean(aucs), params == self.best)
            for params, aucs in self.fold_aucs.items()
        )
        return create_literal_df(
            spark,
            rows,
            "num_trees int, max_depth int, fold_aucs array<double>, mean_auc double, "
            "is_best boolean",
        )


@dataclass(frozen=True)
class TrainingResult:
    """The best model, cross-validation results, and labelled ``users`` with their ``split``."""

    model: PurchaseModel
    comparison: CrossValidationResult
    users: DataFrame

    def predictions(self) -> DataFrame:
        """Return each user's label, split, probability and prediction."""
        scored_df = self.model.score(self.users)
        return scored_df.select("user_id", LABEL, "split", "probability", "prediction")

    def evaluation(self) -> DataFrame:
        """Return one row of dataset counts, selected hyperparameters and test metrics."""
        is_test = col("split") == ex.TEST
        test_predictions = materialize(self.predictions().where(is_test))
        summary = self.users.agg(
            count("*").alias("users"),
            F.sum(LABEL).alias("buyers"),
            count_if(~is_test).alias("train_users"),
            count_if(is_test).alias("test_users"),
            *(
                lit(value).alias(name)
                for name, value in self.comparison.best._asdict().items()
            ),
        )
        auc = area_under_roc(test_predictions, "probability").select("auc").scalar()
        return attach_row(summary, classification_metrics(test_predictions)).select(
            *summary.columns,
            *("tp", "fp", "fn", "tn"),
            auc.alias("auc"),
            *("accuracy", "precision", "recall", "f1"),
        )


def compare_settings(
    users: DataFrame, search: Search = Search()
) -> CrossValidationResult:
    """Cross-validate the parameter grid on the training split of the labelled ``users``."""
    users = materialize(ex.with_split(users, search.train_share, search.seed))
    with _training_folds(users, search) as folds:
        return _cross_validate(folds, search)


def train(users: DataFrame, search: Search = Search()) -> TrainingResult:
    """Run the grid search and refit the best model on all training users, holding out test users."""
    users = materialize(ex.with_split(users, search.train_share, search.seed))
    with _training_folds(users, search) as folds:
        cv_result = _cross_validate(folds, search)
        forest = fit_forest(folds.examples, cv_result.best, search.seed)
    return TrainingResult(PurchaseModel(forest, search.features), cv_result, users)


class _Folds(NamedTuple):
    """Training ``examples`` with a ``fold`` column, and the ids of folds with both classes."""

    examples: DataFrame
    mixed: set[int]


@contextmanager
def _training_folds(users: DataFrame, search: Search) -> Iterator[_Folds]:
    fold = floor(ex.uniform_user_hash("fold", search.seed) * search.folds)
    train_df = users.where(col("split") == ex.TRAIN).withColumn("fold", fold)
    count_exprs = [count("*").alias("users"), F.sum(LABEL).alias("buyers")]
    fold_counts = train_df.groupBy("fold").agg(*count_exprs).collect()
    user_count = sum(row.users for row in fold_counts)
    ex.require_both_labels(user_count, sum(row.buyers for row in fold_counts))
    if len(fold_counts) < 2:
        raise ex.UntrainableError(
            f"{user_count} training users are too few to cross-validate"
        )
    with ex.fixed_layout(
        as_examples(train_df, search.features, "fold"), "user_id", user_count
    ) as examples:
        yield _Folds(
            examples, {row.fold for row in fold_counts if 0 < row.buyers < row.users}
        )


def _cross_validate(folds: _Folds, search: Search) -> CrossValidationResult:
    """Evaluate the parameter grid on all folds concurrently, starting with the slowest fits.

    Combinations that differ only in depth share one fit, by pruning the deepest forest.
    ``CrossValidator`` would refit each one, run folds sequentially and not report per-fold AUC.
    """
    examples, fold = folds.examples, col("fold")
    spark = examples.sparkSession

    def evaluate_fold(num_trees: int, k: int) -> dict[ForestParams, float]:
        candidates = [params for params in search.grid if params.num_trees == num_trees]
        deepest_forest = fit_forest(
            examples.where(fold != k), max(candidates), search.seed
        )
        if k not in folds.mixed:
            return dict.fromkeys(candidates, CHANCE_AUC)
        validation_df = examples.where(fold == k)
        return {
            params: forest_auc(
                prune_forest(spark, deepest_forest, params.max_depth), validation_df
            )
            for params in candidates
        }

    fold_ids = range(search.folds)
    if single_class_folds := [k for k in fold_ids if k not in folds.mixed]:
        log.warning(
            "Folds %s hold one label only and get an area of %s",
            single_class_folds,
            CHANCE_AUC,
        )
    tree_counts = sorted({params.num_trees for params in search.grid}, reverse=True)
    trials = list(product(tree_counts, fold_ids))
    tasks = [partial(evaluate_fold, *trial) for trial in trials]
    aucs = dict(
        zip(trials, run_concurrently(spark, tasks, _fit_parallelism(examples, search)))
    )
    return CrossValidationResult(
        {
            params: [aucs[params.num_trees, k][params] for k in fold_ids]
            for params in search.grid
        }
    )


def _fit_parallelism(examples: DataFrame, search: Search) -> int:
    """Limit concurrent fits to what keeps all cores busy, as each caches a copy of the examples."""
    target_tasks = (
        _TASKS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        search.parallelism,
        max(2, math.ceil(target_tasks / examples.rdd.getNumPartitions())),
    )
