"""Backtest the next-period model by training on one period and scoring the following one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_sub

from tillscope.models.forest import DEFAULT_FOREST, ForestParams, fit_purchase_model
from tillscope.operators.customers import cutoff_date
from tillscope.operators.users import features_as_of
from tillscope.rules import HORIZON_DAYS


def out_of_time_scores(
    features: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    setting: ForestParams = DEFAULT_FOREST,
) -> DataFrame:
    """Score users for the log's last ``horizon_days``, holding that period out of training.

    The model is trained on the preceding period. A user-level holdout covers the same weeks as the
    training set, so only out-of-time validation shows the impact of seasonality and sale days.
    """
    cutoff = cutoff_date(features, horizon_days)
    train_features = features_as_of(
        features, date_sub(cutoff, horizon_days), horizon_days
    )
    model = fit_purchase_model(train_features, setting)
    return model.score(features_as_of(features, cutoff, horizon_days))
