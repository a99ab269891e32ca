import math
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.datasets import Interaction, time_after
from tests.support import assert_rows_equal, features, make_interactions_df
from tillscope.functions.money import to_cents, to_dollars
from tillscope.operators.cleaning import (
    clean,
    enrich,
    load_profile,
    duplicate_row_stats,
)
from tillscope.rules import DayParts, PriceBands
from tillscope.sources.tables import read_table


def collect_column(df, column):
    return [row[column] for row in df.orderBy("product_id").collect()]


def test_time_segment_boundaries(spark):
    times = [
        datetime(2024, 3, 4, hour, 59) for hour in (0, 5, 6, 11, 12, 17, 18, 22, 23)
    ] + [None]
    df = features(
        spark, [Interaction(time, product_id=n) for n, time in enumerate(times)]
    )
    expected = (
        "night night morning morning afternoon afternoon evening evening night night"
    )
    assert collect_column(df, "time_segment") == expected.split()


def test_weekend_is_saturday_and_sunday(spark):
    friday_to_monday = [time_after(days=day) for day in (4, 5, 6, 7)] + [None]
    df = features(
        spark,
        [Interaction(time, product_id=n) for n, time in enumerate(friday_to_monday)],
    )
    assert collect_column(df, "day_of_week") == [6, 7, 1, 2, None]
    assert collect_column(df, "is_weekend") == [0, 1, 1, 0, 0]


def test_boundary_price_falls_in_higher_band(spark):
    prices = [-1.0, 0.0, 49.99, None, math.nan, 50.0, 199.99, 200.0, math.inf]
    df = features(
        spark,
        [Interaction(price=price, product_id=n) for n, price in enumerate(prices)],
    )
    assert (
        collect_column(df, "price_category")
        == ["budget"] * 5 + ["mid-range"] * 2 + ["premium"] * 2
    )
    assert collect_column(df, "price")[3:5] == [0.0, 0.0]


def test_event_hour_is_preserved_in_session_timezone_dst_gap(spark):
    assert (
        features(spark, [Interaction(datetime(2024, 3, 10, 2, 30))]).first().event_hour
        == 2
    )


def test_enrich_accepts_custom_rules(spark):
    day_parts = DayParts((("open", 9, 12),), "closed")
    price_bands = PriceBands((("cheap", 10.0),), "dear")
    row = enrich(
        make_interactions_df(spark, [Interaction()]), day_parts, price_bands
    ).first()
    assert (row.time_segment, row.price_category) == ("open", "dear")


def test_clean_drops_only_rows_with_null_required_fields(spark):
    dropped = [
        Interaction(user_id=None),
        Interaction(product_id=None),
        Interaction(event_type=None),
    ]
    unchanged = [
        Interaction(None),
        Interaction(event_type="", brand=" "),
        Interaction(),
        Interaction(),
    ]
    with_nulls = Interaction(brand=None, category_code=None, price=None)
    filled = Interaction(brand="unknown", category_code="unknown", price=0.0)
    assert_rows_equal(
        clean(make_interactions_df(spark, [*dropped, *unchanged, with_nulls])),
        [*unchanged, filled],
    )


def test_clean_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(read_table(spark, awkward_dir, "interactions"))
    assert_rows_equal(clean(cleaned_df), cleaned_df)


def test_profile_counts_missing_optional_values_in_valid_rows_only(spark):
    events = [
        Interaction(time_after(days=9), user_id=None, product_id=None, brand=None),
        Interaction(price=math.nan),
        Interaction(None, brand=None),
    ]
    day = date(2024, 3, 4)
    assert_rows_equal(
        load_profile(make_interactions_df(spark, events)),
        [(3, 1, 1, 0, 2, 1, 0, 1, 1, day, day)],
    )


def test_duplicates_are_detected_before_filling_nulls(spark):
    events = [
        Interaction(brand=None),
        Interaction(brand=None),
        Interaction(brand="unknown"),
    ]
    events += [
        Interaction(price=math.nan),
        Interaction(price=math.nan),
        Interaction(price=None),
    ]
    assert_rows_equal(
        duplicate_row_stats(make_interactions_df(spark, events)),
        [("view", 6, 4, 2, 30.0, 20.0)],
    )


def test_summing_in_cents_avoids_precision_loss(spark):
    price = when(col("id") == 0, 1e13).otherwise(0.01)
    prices_df = spark.range(0, 100_001, 1, 1).select(price.alias("price"))
    direct_sum, sum_via_cents = prices_df.agg(
        F.round(F.sum("price"), 2), to_dollars(F.sum(to_cents(col("price"))))
    ).first()
    assert sum_via_cents == 1e13 + 1000 != direct_sum
