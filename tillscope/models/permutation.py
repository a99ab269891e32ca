"""Permutation feature importance.

A forest's impurity-based importances are computed on training data and favour high-cardinality
features, such as prices, even when they have no predictive value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from tillscope.models.examples import SEED, TEST, TRAIN, uniform_user_hash, with_split
from tillscope.models.forest import DEFAULT_FOREST, ForestParams, fit_purchase_model
from tillscope.operators.evaluation import area_under_roc
from tillscope.operators.ordering import rank_all
from tillscope.operators.users import FEATURES, LABEL
from tillscope.storage.scratch import materialize

_NO_FEATURE = ""


def permutation_importance(
    users: DataFrame, params: ForestParams = DEFAULT_FOREST, seed: int = SEED
) -> DataFrame:
    """Compute the test ROC AUC after permuting each feature's values across users.

    ``auc_drop`` is the decrease from the unpermuted baseline. Correlated features, such as views
    and the engagement score, share their importance.
    """
    users = materialize(with_split(users, seed=seed))
    model = fit_purchase_model(users.where(col("split") == TRAIN), params, seed=seed)
    permuted_df = _permute_features(users.where(col("split") == TEST), seed)
    aucs = area_under_roc(model.score(permuted_df), "probability", by=["feature"])
    is_baseline = col("feature") == _NO_FEATURE
    baseline_auc = F.max(when(is_baseline, col("auc"))).over(Window.partitionBy())
    importances = aucs.select(
        "feature", "auc", (baseline_auc - col("auc")).alias("auc_drop")
    )
    return importances.where(~is_baseline)


def _permute_features(users: DataFrame, seed: int) -> DataFrame:
    """Return a baseline row for each user, plus one row per ``feature`` with its value permuted.

    The permutation is a circular shift: users are ordered randomly, and each takes the previous
    user's value.
    """
    ranked_df = rank_all(users, [uniform_user_hash("shuffle", seed), "user_id"])
    next_position = (col("position") % col("all_rows") + 1).alias("position")
    shifted_df = ranked_df.select(next_position, struct(*FEATURES).alias("borrowed"))
    feature_cols = (
        when(col("feature") == name, col("borrowed")[name])
        .otherwise(col(name))
        .alias(name)
        for name in FEATURES
    )
    return (
        ranked_df.join(shifted_df, "position")
        .withColumn("feature", explode(lit([_NO_FEATURE, *FEATURES])))
        .select("feature", LABEL, *feature_cols)
    )
