"""Uploads must be applied exactly once despite out-of-order delivery, retries and crashes."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import month

from tests.datasets import BASE_TIME, Interaction, time_after
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_interactions_df,
    make_upload_df,
)
from tillscope.jobs.brand_table import BrandTable
from tillscope.jobs.customer_table import CustomerTable
from tillscope.jobs.feature_table import FeatureTable
from tillscope.jobs.user_table import UserTable
from tillscope.operators.deliveries import upload_quality
from tillscope.plans import nightly
from tillscope.sources.tables import read_table
from tillscope.storage.store import Store


class SimulatedCrash(Exception):
    pass


def crash(*_):
    raise SimulatedCrash


@pytest.mark.parametrize(
    ("kind", "result", "sql"),
    [
        (FeatureTable, FeatureTable.daily_summary, nightly.FEATURE_TABLE_APPEND_SQL),
        (UserTable, UserTable.read, nightly.USER_FEATURES_UPSERT_SQL),
        (CustomerTable, CustomerTable.read, nightly.RFM_REFRESH_SQL),
        (BrandTable, BrandTable.read, nightly.DAILY_BRAND_REVENUE_MERGE_SQL),
    ],
    ids=["features", "users", "customers", "brands"],
)
def test_uploads_are_applied_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, kind, result, sql
):
    root = str(tmp_path / "table")
    uploads_df = read_table(spark, awkward_dir, "interaction_uploads")
    read_table(spark, awkward_dir, "interactions").write.parquet(
        str(tmp_path / "history")
    )
    kind(spark, root).load_history(spark.read.parquet(str(tmp_path / "history")))
    # Truncate the raw history files: incremental runs must not depend on them.
    for file in (tmp_path / "history").glob("*.parquet"):
        file.write_bytes(b"")

    june_uploads_df = uploads_df.where(month("upload_date") == 6)
    assert kind(spark, root).apply_uploads(june_uploads_df) == [
        "2024-06-01",
        "2024-06-02",
    ]
    rows_before_crash = result(kind(spark, root)).collect()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Store, "commit", crash)
        kind(spark, root).apply_uploads(uploads_df)
    assert_rows_equal(result(kind(spark, root)), rows_before_crash)

    assert len(kind(spark, root).apply_uploads(uploads_df)) == 4
    assert kind(spark, root).apply_uploads(uploads_df) == []
    assert_matches_sql(result(kind(spark, root)), awkward_dir, sql)


def test_late_row_is_appended_to_event_date_partition_without_rewrites(spark, tmp_path):
    def get_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}

    table = FeatureTable(spark, str(tmp_path))
    table.load_history(
        make_interactions_df(
            spark, [Interaction(BASE_TIME), Interaction(time_after(days=1))]
        )
    )
    mtimes_before = get_file_mtimes()
    table.apply_uploads(
        make_upload_df(spark, date(2024, 4, 1), [Interaction(BASE_TIME)])
    )
    assert mtimes_before.items() < get_file_mtimes().items()
    assert [file.parent.name for file in get_file_mtimes().keys() - mtimes_before] == [
        "event_date=2024-03-04"
    ]


def test_rows_are_sorted_by_event_type_within_date_partition(spark, tmp_path):
    event_types = ["view", "purchase", "cart"] * 3
    events = [Interaction(event_type=event_type) for event_type in event_types]
    FeatureTable(spark, str(tmp_path)).load_history(make_interactions_df(spark, events))
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.ParquetFile(file).read()["event_type"].to_pylist() == sorted(event_types)


def test_recency_increases_for_customers_without_new_events(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    table.load_history(
        make_interactions_df(spark, [Interaction(BASE_TIME, "purchase")])
    )
    table.apply_uploads(
        make_upload_df(
            spark, date(2024, 5, 1), [Interaction(time_after(days=31), user_id=2)]
        )
    )
    assert_rows_equal(table.read(), [(1, 31, 1, 10.0, "At-Risk", "Active")])


def test_reloading_history_resets_table_state(spark, tmp_path):
    table = UserTable(spark, str(tmp_path))
    upload_df = make_upload_df(
        spark, date(2024, 4, 1), [Interaction(product_id=1), Interaction(product_id=2)]
    )
    for _ in range(2):
        table.load_history(make_interactions_df(spark, [Interaction(product_id=1)]))
        assert table.apply_uploads(upload_df) == ["2024-04-01"]
    assert_rows_equal(table.read().select("total_events", "unique_products"), [(3, 2)])


def test_row_count_change_in_applied_upload_is_logged(spark, tmp_path, caplog):
    table = FeatureTable(spark, str(tmp_path))
    table.load_history(make_interactions_df(spark, []))
    upload_df = make_upload_df(spark, date(2024, 4, 1), [Interaction()])
    for _ in range(2):
        table.apply_uploads(upload_df)
    assert "changed" not in caplog.text
    assert table.apply_uploads(upload_df.union(upload_df)) == []
    assert "changed after use: ['2024-04-01']" in caplog.text


def test_apply_uploads_requires_history_and_upload_date(spark, tmp_path):
    table = BrandTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no history"):
        table.apply_uploads(make_upload_df(spark, date(2024, 4, 1), [Interaction()]))
    table.load_history(make_interactions_df(spark, []))
    with pytest.raises(ValueError, match="upload_date"):
        table.apply_uploads(make_upload_df(spark, None, [Interaction()]))


def test_duplicate_counts_as_resent_only_in_later_upload(spark):
    first_date = date(2024, 3, 7)
    second_date = date(2024, 3, 8)
    events = [
        Interaction(),
        Interaction(),
        Interaction(None),
        Interaction(user_id=None),
    ]
    uploads_df = make_upload_df(spark, first_date, events).union(
        make_upload_df(spark, second_date, events)
    )
    assert_rows_equal(
        upload_quality(uploads_df),
        [(first_date, 4, 1, 1, 0, 0), (second_date, 4, 1, 1, 2, 3)],
    )
