"""Binary classification metrics for purchase scores and predictions.

Input is one row per user with the 0/1 label ``purchased``. Rank statistics use counts per distinct
score, so even a score shared by most users is reduced to one row before sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    mean,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tillscope.functions.rates import f1_score, ratio_or_zero
from tillscope.operators.ordering import rank_all, running_totals
from tillscope.operators.tallies import sum_columns
from tillscope.operators.users import FEATURES, LABEL
from tillscope.sources.literals import create_literal_df

# Features are rounded to this many decimals so that floating-point noise does not break ties.
SCORE_DECIMALS = 6

_CLASSES = ("buyers", "non_buyers")


def cart_rate_rule(users: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a baseline ``prediction`` that is 1 when the cart rate is at least ``threshold``."""
    return users.withColumn("prediction", (col("cart_rate") >= threshold).cast("int"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix of the 0/1 ``prediction`` column as a single row."""
    is_buyer = col(LABEL) == 1
    predicted_buyer = col("prediction") == 1
    return predictions.agg(
        count_if(predicted_buyer & is_buyer).alias("tp"),
        count_if(predicted_buyer & ~is_buyer).alias("fp"),
        count_if(~predicted_buyer & is_buyer).alias("fn"),
        count_if(~predicted_buyer & ~is_buyer).alias("tn"),
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix with accuracy, precision, recall and F1 (0 where undefined)."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return confusion_matrix(predictions).withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": precision,
            "recall": recall,
            "f1": f1_score(precision, recall),
        }
    )


def area_under_roc(users: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the probability that a buyer scores higher than a non-buyer.

    Ties count as half. Returns a single row, or one row per ``by`` group. ``auc`` is null if
    either class is missing.
    """
    counts = running_totals(
        _class_counts(users, *by, score), [score], ["non_buyers"], within=by
    )
    return counts.groupBy(*by).agg(
        *sum_columns(*_CLASSES), _auc_aggregate().alias("auc")
    )


def roc_curve(users: DataFrame, score: str) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct ``score`` as a threshold."""
    counts = running_totals(_class_counts(users, score), [desc(score)], _CLASSES)
    tp = col("running_buyers")
    fp = col("running_non_buyers")
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, col("all_buyers"))
    return counts.select(
        col(score).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        recall.alias("recall"),
        ratio_or_zero(fp, col("all_non_buyers")).alias("false_positive_rate"),
        precision.alias("precision"),
        f1_score(precision, recall).alias("f1"),
    )


def gains_table(users: DataFrame, score: str) -> DataFrame:
    """Compute cumulative gains and lift per decile, ranking users by descending ``score``."""
    ranked = rank_all(
        users.select("user_id", score, LABEL), [desc(score), "user_id"], [LABEL]
    )
    decile_index = call_function("div", 10 * (col("position") - 1), col("all_rows"))
    total_buyers = F.max(f"all_{LABEL}")
    return ranked.groupBy((decile_index + 1).cast("int").alias("decile")).agg(
        count("*").alias("users"),
        F.sum(LABEL).alias("buyers"),
        ratio_or_zero(100 * F.max(f"running_{LABEL}"), total_buyers).alias(
            "captured_pct"
        ),
        ratio_or_zero(mean(LABEL), total_buyers / F.max("all_rows")).alias("lift"),
    )


def calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and actual purchase rates in equal-width ``probability`` bins."""
    bin_index = least(floor(col("probability") * num_bins), lit(num_bins - 1))
    return predictions.groupBy((bin_index / num_bins).alias("probability_from")).agg(
        count("*").alias("users"),
        F.sum(LABEL).alias("buyers"),
        (100 * mean("probability")).alias("predicted_pct"),
        (100 * mean(LABEL)).alias("actual_pct"),
    )


def feature_aucs(users: DataFrame) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature as a purchase score."""
    aucs = area_under_roc(_feature_scores(users, LABEL), "score", by=["feature"])
    return _pad_missing_features(aucs).fillna(0, subset=list(_CLASSES))


def approx_feature_aucs(users: DataFrame, num_points: int = 1000) -> DataFrame:
    """Approximate :func:`feature_aucs` from ``num_points`` curve points, without sorting users.

    Each class is represented by ``num_points / 2`` evenly spaced quantiles from a mergeable sketch.
    The error in its CDF is at most ``1.2 / num_points``, so the AUC error is at most twice that.
    """
    per_class = num_points // 2
    probs = expr(
        f"array({', '.join(f'{(n + 0.5) / per_class}D' for n in range(per_class))})"
    )
    sketches = (
        _feature_scores(users, LABEL)
        .groupBy("feature", LABEL)
        .agg(
            (count("*") / per_class).alias("weight"),
            percentile_approx("score", probs, accuracy=5 * num_points).alias(
                "quantiles"
            ),
        )
    )
    quantiles = sketches.select(
        "feature", LABEL, "weight", explode("quantiles").alias("score")
    )
    counts = _class_counts(quantiles, "feature", "score", weight=col("weight"))
    score_window = Window.partitionBy("feature").orderBy("score")
    aucs = (
        counts.withColumn("running_non_buyers", F.sum("non_buyers").over(score_window))
        .groupBy("feature")
        .agg(
            *(F.round(F.sum(name)).cast("bigint").alias(name) for name in _CLASSES),
            F.round(_auc_aggregate(), 9).alias("approx_auc"),
        )
    )
    return _pad_missing_features(aucs).fillna(0, subset=list(_CLASSES))


def feature_drift(populations: DataFrame) -> DataFrame:
    """Compute baseline and current means and the exact Kolmogorov-Smirnov statistic per feature.

    Expects the output of :func:`tillscope.operators.users.features_before_and_after`.
    """
    groups = {"baseline": ~col("is_current"), "current": col("is_current")}
    counts = (
        _feature_scores(populations, "is_current")
        .groupBy("feature", "score")
        .agg(
            *(count_if(in_group).alias(name) for name, in_group in groups.items()),
            *(
                F.sum(when(in_group, col("value"))).alias(f"{name}_sum")
                for name, in_group in groups.items()
            ),
        )
    )
    baseline_cdf, current_cdf = (try_divide(f"running_{n}", f"all_{n}") for n in groups)
    drift = (
        running_totals(counts, ["score"], list(groups), within=["feature"])
        .groupBy("feature")
        .agg(
            *(
                try_divide(F.sum(f"{n}_sum"), F.sum(n)).alias(f"{n}_mean")
                for n in groups
            ),
            F.max(F.abs(baseline_cdf - current_cdf)).alias("ks"),
        )
    )
    return _pad_missing_features(drift)


def _class_counts(users: DataFrame, *by: str, weight: Column | int = 1) -> DataFrame:
    label = col(LABEL)
    return users.groupBy(*by).agg(
        F.sum(label * weight).alias("buyers"),
        F.sum((1 - label) * weight).alias("non_buyers"),
    )


def _auc_aggregate() -> Column:
    """Build the AUC aggregate over class counts accumulated in ascending score order.

    Uses doubles because the number of pairs can overflow a 64-bit integer.
    """
    non_buyers_below = col("running_non_buyers") - col("non_buyers") / 2
    num_pairs = F.sum("buyers").cast("double") * F.sum("non_buyers")
    return try_divide(F.sum(col("buyers") * non_buyers_below), num_pairs)


def _feature_scores(users: DataFrame, extra_col: str) -> DataFrame:
    """Unpivot to one row per user and feature, with the raw ``value`` and rounded ``score``."""
    feature_structs = (
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("value"),
            F.round(name, SCORE_DECIMALS).cast("double").alias("score"),
        )
        for name in FEATURES
    )
    return users.select(extra_col, inline(array(*feature_structs)))


def _pad_missing_features(results: DataFrame) -> DataFrame:
    """Pad ``results`` (at most one row per feature) to list all features, even for empty input."""
    names = create_literal_df(
        results.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    return names.join(broadcast(results), "feature", "left")
