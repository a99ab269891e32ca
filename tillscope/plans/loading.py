"""Queries that read, audit, clean and enrich raw interactions."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.feature_table import FeatureTable
from tillscope.jobs.quarantine import quarantine_lines
from tillscope.operators import cleaning, csv_quality
from tillscope.plans.inputs import (
    HISTORY_SQL,
    archived_lines,
    csv_exports,
    features_sql,
    history,
)
from tillscope.sources import adapters, csv
from tillscope.sources.tables import read_table
from tillscope.storage.scratch import new_scratch_path

CSV_FIELDS_SQL = """(
    SELECT *, [
        nullif(
            if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field),
            '')
        FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT *, rtrim(line_text, chr(13)) AS content FROM interaction_lines)
    WHERE NOT regexp_full_match(content, ' *')
      AND content <> 'event_time,event_type,product_id,category_code,brand,price,user_id')"""


def _whole_number_sql(text: str) -> str:
    return (
        rf"if(regexp_full_match({text}, '[+-]?\d+'), try_cast({text} AS BIGINT), NULL)"
    )


def _number_sql(text: str) -> str:
    pattern = r"NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DOUBLE), NULL)"
    )


def _time_sql(text: str) -> str:
    stripped = f"regexp_replace({text}, ' UTC$', '')"
    parsed = f"try_strptime({stripped}, '%Y-%m-%d %H:%M:%S')"
    return f"if({parsed}::VARCHAR = {stripped} AND isfinite({parsed}), {parsed}, NULL)"


CSV_RECORDS_SQL = f"""(
    SELECT *, {_time_sql("fields[1]")} AS event_time, fields[2] AS event_type,
        {_whole_number_sql("fields[3]")} AS product_id, fields[4] AS category_code,
        fields[5] AS brand, {_number_sql("fields[6]")} AS price,
        {_whole_number_sql("fields[7]")} AS user_id
    FROM {CSV_FIELDS_SQL})"""


def csv_interactions_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports into typed columns, setting unparseable values to null."""
    return csv.read_interactions(spark, csv_exports(spark, data_dir), csv.HEADER)


CSV_INTERACTIONS_READ_SQL = f"""
SELECT event_time, event_type, product_id, category_code, brand, price, user_id
FROM {CSV_RECORDS_SQL}"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each CSV export and report the supporting value counts."""
    return csv_quality.column_types(archived_lines(spark, data_dir))


CSV_COLUMN_TYPES_SQL = f"""
SELECT file_name, column_name, count(field) AS filled,
    count({_whole_number_sql("field")}) AS whole_numbers,
    count({_number_sql("field")}) AS numbers,
    count({_time_sql("field")}) AS times,
    CASE filled WHEN 0 THEN 'string'
        WHEN count(try_cast({_whole_number_sql("field")} AS INT)) THEN 'int'
        WHEN whole_numbers THEN 'bigint' WHEN numbers THEN 'double' WHEN times THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM (
    SELECT file_name, unnest(fields[1:7]) AS field,
        unnest(['event_time', 'event_type', 'product_id', 'category_code', 'brand', 'price',
                'user_id']) AS column_name
    FROM {CSV_FIELDS_SQL})
GROUP BY file_name, column_name"""


def csv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that loading would drop or silently alter, with the reasons."""
    return quarantine_lines(
        archived_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


CSV_LINE_VALIDATION_SQL = f"""
SELECT line_id, file_name, line_text, problems, problems LIKE '%no\\_%' ESCAPE '\\' AS dropped
FROM (
    SELECT *, concat_ws(',',
        if(len(fields) <> 7, 'field_count', NULL),
        if(fields[1] IS NOT NULL AND event_time IS NULL, 'bad_event_time', NULL),
        if(event_type IS NULL, 'no_event_type', NULL),
        if(product_id IS NULL, 'no_product_id', NULL),
        if(fields[6] IS NOT NULL AND price IS NULL, 'bad_price', NULL),
        if(user_id IS NULL, 'no_user_id', NULL)) AS problems
    FROM {CSV_RECORDS_SQL})
WHERE problems <> ''"""


def csv_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a stored feature table and return its rows."""
    table = FeatureTable(spark, new_scratch_path(spark, "features"))
    table.load_csv(csv_exports(spark, data_dir), csv.HEADER)
    return table.read().drop("upload_date")


CSV_TO_FEATURE_TABLE_SQL = (
    f"SELECT * FROM {features_sql(f'({CSV_INTERACTIONS_READ_SQL})')}"
)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after cleaning, null and fill counts, and the date range."""
    return cleaning.load_profile(read_table(spark, data_dir, "interactions"))


LOAD_PROFILE_SQL = """
SELECT count(*) AS initial_count,
    count(*) - count(user_id) AS null_user_id,
    count(*) - count(product_id) AS null_product_id,
    count(*) - count(event_type) AS null_event_type,
    count(*) FILTER (kept) AS total_records,
    count(*) FILTER (kept AND brand IS NULL) AS filled_brand,
    count(*) FILTER (kept AND category_code IS NULL) AS filled_category,
    count(*) FILTER (kept AND (price IS NULL OR isnan(price))) AS filled_price,
    count(*) FILTER (kept AND event_time IS NULL) AS undated,
    min(event_time::DATE) FILTER (kept) AS min_date,
    max(event_time::DATE) FILTER (kept) AS max_date
FROM (
    SELECT *, user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL AS kept
    FROM interactions)"""


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null user, product or event type; fill missing brand, category and price."""
    return cleaning.clean(read_table(spark, data_dir, "interactions"))


CLEAN_INTERACTIONS_SQL = f"""
SELECT event_time, event_type, product_id, category_code, brand, price, user_id
FROM {HISTORY_SQL}"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned interactions with hour, date, weekday, time segment and price category."""
    return history(spark, data_dir)


INTERACTION_FEATURES_SQL = f"SELECT * FROM {HISTORY_SQL}"


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates, which cleaning retains, inflate counts and amounts."""
    return cleaning.duplicate_row_stats(read_table(spark, data_dir, "interactions"))


REPEATED_ROWS_AUDIT_SQL = """
WITH kept AS (
    SELECT *, if(price IS NULL OR isnan(price), 0, price) AS paid FROM interactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL)
SELECT event_type, n, distinct_rows, n - distinct_rows AS surplus_rows, amount, distinct_amount
FROM (SELECT event_type, count(*) AS n, round(sum(paid), 2) AS amount FROM kept GROUP BY ALL)
JOIN (
    SELECT event_type, count(*) AS distinct_rows, round(sum(paid), 2) AS distinct_amount
    FROM (SELECT DISTINCT * FROM kept) GROUP BY ALL) USING (event_type)"""


def interactions_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a generic event log to the product catalogue and map it to the interaction schema."""
    events_df, products_df = (
        read_table(spark, data_dir, name) for name in ("events", "part")
    )
    return adapters.interactions_from_events(events_df, products_df)


INTERACTIONS_FROM_EVENTS_SQL = """
SELECT event_id, ts AS event_time, if(event_type = 'click', 'cart', event_type) AS event_type,
    product_id, p_type AS category_code, p_brand AS brand, value AS price, user_id
FROM (
    SELECT *, if(json_valid(props), props, NULL) AS document,
        if(json_type(document, '$.k') IN ('BIGINT', 'UBIGINT'),
           try_cast(json_extract_string(document, '$.k') AS BIGINT), NULL) AS product_id
    FROM events)
LEFT JOIN part ON p_partkey = product_id"""
