"""Per-user features and metrics for how well each one separates buyers from non-buyers."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import evaluation, users
from tillscope.operators.cleaning import prepare
from tillscope.plans.inputs import (
    COMBINED_SQL,
    FUNNEL_COUNTS_SQL,
    HISTORY_SQL,
    PURCHASES_SQL,
    REVENUE_SQL,
    UPLOADS_SQL,
    VIEW_TO_PURCHASE_SQL,
    history,
    uploads,
)

NINE_FEATURES_SQL = """
    count(*) AS total_events, count(DISTINCT product_id) AS unique_products,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'cart') AS cart_count,
    count(*) FILTER (is_weekend = 1) AS weekend_activity,
    avg(price) AS avg_price, max(price) AS max_price,
    view_count + 2 * cart_count AS engagement_score, cart_count / (view_count + 1) AS cart_rate"""

PURCHASE_LABEL_SQL = """
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    (purchase_count > 0)::INT AS purchased"""

FEATURE_NAMES_SQL = f"(SELECT unnest({list(users.FEATURES)}) AS feature)"

F1_SQL = "coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1"


def _rounded_features_sql(features_sql: str) -> str:
    """Build SQL to unpivot and round features; the epsilon makes mean prices round half up."""
    return f"""(
    SELECT *, round(value * (1 + 1e-14), 6) AS score
    FROM (
        SELECT *, unnest({list(users.FEATURES)}) AS feature,
            unnest([{", ".join(users.FEATURES)}]::DOUBLE[]) AS value
        FROM ({features_sql})))"""


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's behavioural features and purchase label."""
    return users.user_features(history(spark, data_dir))


USER_FEATURES_SQL = f"""
SELECT user_id, {NINE_FEATURES_SQL}, {PURCHASE_LABEL_SQL} FROM {HISTORY_SQL} GROUP BY user_id"""


def leak_free_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user features from non-purchase events only, to avoid label leakage."""
    return users.leak_free_user_features(history(spark, data_dir))


LEAK_FREE_USER_FEATURES_SQL = f"""
SELECT *, (user_id IN (SELECT user_id FROM {PURCHASES_SQL}))::INT AS purchased
FROM (
    SELECT user_id, {NINE_FEATURES_SQL}
    FROM {HISTORY_SQL} WHERE event_type <> 'purchase' GROUP BY user_id)"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user features as of two weeks before the last event, labelled by later purchases."""
    return users.point_in_time_features(history(spark, data_dir))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH log AS (SELECT *, max(event_date) OVER () - 14 AS cutoff_date FROM {HISTORY_SQL}),
later_buyers AS (SELECT user_id FROM log WHERE event_type = 'purchase' AND event_date > cutoff_date)
SELECT *, (user_id IN (FROM later_buyers))::INT AS purchased
FROM (
    SELECT user_id, cutoff_date, {NINE_FEATURES_SQL}
    FROM log WHERE event_date <= cutoff_date GROUP BY user_id, cutoff_date)"""


def heavy_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of the most active 1% of users on funnel metrics and revenue."""
    return users.heavy_user_impact(history(spark, data_dir))


HEAVY_USER_IMPACT_SQL = f"""
WITH sizes AS (SELECT user_id, count(*) AS n FROM {HISTORY_SQL} GROUP BY user_id),
marked AS (
    SELECT *, min(n) FILTER (covers) OVER () AS threshold
    FROM (SELECT *, 100 * count(*) OVER (ORDER BY n) >= 99 * count(*) OVER () AS covers FROM sizes))
SELECT if(n > threshold, 'heavy', 'regular') AS user_group, threshold,
    count(DISTINCT user_id) AS users, count(*) AS total_events,
    {FUNNEL_COUNTS_SQL}, {REVENUE_SQL}, {VIEW_TO_PURCHASE_SQL}
FROM {HISTORY_SQL} JOIN marked USING (user_id) GROUP BY 1, 2"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for predicting a purchase when ``cart_rate >= 0.5``."""
    return evaluation.confusion_matrix(
        evaluation.cart_rate_rule(user_features(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""
SELECT count(*) FILTER (cart_rate >= 0.5 AND purchased = 1) AS tp,
    count(*) FILTER (cart_rate >= 0.5 AND purchased = 0) AS fp,
    count(*) FILTER (cart_rate < 0.5 AND purchased = 1) AS fn,
    count(*) FILTER (cart_rate < 0.5 AND purchased = 0) AS tn
FROM ({USER_FEATURES_SQL})"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for the cart-rate rule, as a model baseline."""
    predictions = evaluation.cart_rate_rule(user_features(spark, data_dir))
    return evaluation.classification_metrics(predictions)


CLASSIFICATION_METRICS_SQL = f"""
SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {F1_SQL}
FROM ({CONFUSION_MATRIX_SQL})"""


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each user feature when used as a purchase score."""
    return evaluation.feature_aucs(user_features(spark, data_dir))


AUC_ROC_SQL = f"""
SELECT feature, count(*) FILTER (purchased = 1) AS buyers,
    count(*) FILTER (purchased = 0) AS non_buyers,
    (sum(mean_rank) FILTER (purchased = 1) - buyers * (buyers + 1) / 2)
        / nullif(buyers * non_buyers, 0) AS auc
FROM {FEATURE_NAMES_SQL}
LEFT JOIN (
    SELECT feature, purchased, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mean_rank
    FROM {_rounded_features_sql(USER_FEATURES_SQL)}
    WINDOW ranked AS (PARTITION BY feature ORDER BY score)) USING (feature)
GROUP BY feature"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement score's ROC and precision-recall curves for threshold selection."""
    return evaluation.roc_curve(user_features(spark, data_dir), "engagement_score")


ROC_CURVE_SQL = f"""
WITH users AS ({USER_FEATURES_SQL})
SELECT threshold,
    count(*) FILTER (engagement_score >= threshold AND purchased = 1) AS tp,
    count(*) FILTER (engagement_score >= threshold AND purchased = 0) AS fp,
    coalesce(tp / nullif(count(*) FILTER (purchased = 1), 0), 0) AS recall,
    coalesce(fp / nullif(count(*) FILTER (purchased = 0), 0), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision, {F1_SQL}
FROM (SELECT *, unnest((SELECT list(DISTINCT engagement_score) FROM users)) AS threshold FROM users)
GROUP BY threshold"""


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift by decile, ranking users by cart rate."""
    return evaluation.gains_table(user_features(spark, data_dir), "cart_rate")


GAINS_TABLE_SQL = f"""
SELECT *,
    coalesce(100 * sum(buyers) OVER (ORDER BY decile) / nullif(sum(buyers) OVER (), 0), 0)
        AS captured_pct,
    coalesce(buyers / users / nullif(sum(buyers) OVER () / sum(users) OVER (), 0), 0) AS lift
FROM (
    SELECT (1 + 10 * (place - 1) // n)::INT AS decile, count(*) AS users,
        sum(purchased)::BIGINT AS buyers
    FROM (
        SELECT purchased, row_number() OVER (ORDER BY cart_rate DESC, user_id) AS place,
            count(*) OVER () AS n
        FROM ({USER_FEATURES_SQL}))
    GROUP BY decile)"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feature between historical users and users active in the uploads."""
    populations = users.features_before_and_after(
        history(spark, data_dir), prepare(uploads(spark, data_dir))
    )
    return evaluation.feature_drift(populations)


POPULATIONS_SQL = f"""
SELECT false AS is_new, {NINE_FEATURES_SQL} FROM {HISTORY_SQL} GROUP BY user_id
UNION ALL
SELECT true, {NINE_FEATURES_SQL} FROM {COMBINED_SQL}
WHERE user_id IN (SELECT user_id FROM {UPLOADS_SQL}) GROUP BY user_id"""

FEATURE_DRIFT_SQL = f"""
SELECT feature, avg(value) FILTER (NOT is_new) AS baseline_mean,
    avg(value) FILTER (is_new) AS current_mean, max(abs(old_share - new_share)) AS ks
FROM {FEATURE_NAMES_SQL}
LEFT JOIN (
    SELECT *,
        sum(1 - is_new::INT) OVER up_to / nullif(sum(1 - is_new::INT) OVER whole, 0) AS old_share,
        sum(is_new::INT) OVER up_to / nullif(sum(is_new::INT) OVER whole, 0) AS new_share
    FROM {_rounded_features_sql(POPULATIONS_SQL)}
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY score)
) USING (feature)
GROUP BY feature"""
