"""Logistic regression as an interpretable baseline for the random forest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tillscope.models.examples import validate_and_count_users, to_finite, fixed_layout
from tillscope.operators.users import FEATURES, LABEL
from tillscope.sources.literals import create_literal_df
from tillscope.storage.scratch import materialize


def logistic_weights(users: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit on features transformed by ``ln(1 + max(x, 0))`` and return the weights and intercept.

    The objective is the mean log loss plus ``penalty`` times the sum of squared feature weights.
    """
    log_features = (
        log1p(greatest(to_finite(col(name)), lit(0.0))) for name in FEATURES
    )
    users = materialize(users)
    user_count = validate_and_count_users(users)
    examples = users.select(
        "user_id", LABEL, array_to_vector(array(*log_features)).alias("features")
    )
    # MLlib's ridge term is half of regParam times the sum of squares.
    estimator = LogisticRegression(
        labelCol=LABEL,
        family="binomial",
        regParam=2 * penalty,
        standardization=False,
        maxIter=1000,
        tol=1e-7,
    )
    with fixed_layout(examples, "user_id", user_count) as train_df:
        model = estimator.fit(train_df)
    terms = [
        *zip(FEATURES, model.coefficients.toArray().tolist()),
        ("intercept", model.intercept),
    ]
    rows = ((term, weight, user_count) for term, weight in terms)
    return create_literal_df(
        users.sparkSession, rows, "term string, weight double, users bigint"
    )
