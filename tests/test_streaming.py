"""Live tables must not depend on arrival order, batch boundaries or crashes."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import (
    BASE_TIME,
    Interaction,
    time_after,
    make_arrow_table,
    make_edge_case_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_checkpoints,
    make_interactions_df,
)
from tillscope.jobs.feature_table import FeatureTable
from tillscope.operators.cleaning import prepare
from tillscope.operators.users import leak_free_user_features
from tillscope.plans import streams
from tillscope.plans.customers import segments_sql
from tillscope.plans.inputs import UPLOADS_SQL, history, uploads
from tillscope.schemas import UPLOADS
from tillscope.sources.replay import replay_by_day, stream_parquet
from tillscope.storage.store import Store
from tillscope.streaming.brands import LiveTopBrands
from tillscope.streaming.carts import CART_EVENTS, LiveCartOutcomes
from tillscope.streaming.customers import BUYERS, LiveSegments
from tillscope.streaming.funnels import LiveHourlyFunnel, LiveTimeConversion
from tillscope.streaming.ingest import LiveFeatures
from tillscope.streaming.intent import LiveIntent
from tillscope.streaming.live import ROCKSDB_STATE_CONFIG
from tillscope.streaming.sessions import LiveSessions


class UploadStreamSource:
    def __init__(self, spark, input_dir):
        input_dir.mkdir()
        self.folder = input_dir
        self.stream = stream_parquet(spark, str(input_dir), UPLOADS, files_per_batch=1)

    def deliver(self, rows):
        filename = f"upload-{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("interaction_uploads", rows), self.folder / f".{filename}"
        )
        (self.folder / f".{filename}").rename(self.folder / filename)

    def feed(self, table, *events, on=date(2024, 3, 5)):
        self.deliver([(on, *event) for event in events])
        table.catch_up(self.stream)
        return table.read()


@pytest.fixture
def inbox(spark, tmp_path):
    return UploadStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "table")


def feed_with_crashes(table, source, monkeypatch):
    """Stream shuffled edge-case uploads, failing the second batch before and after its commit."""
    rows = make_edge_case_tables()["interaction_uploads"]
    random.Random(5).shuffle(rows)
    for batch_index in range(3):
        source.deliver(rows[batch_index::3])
    original_commit = Store.commit
    outcomes = iter(["succeed", "crash first", "crash after", "succeed"])

    def flaky_commit(store):
        outcome = next(outcomes)
        if outcome != "crash first":
            original_commit(store)
        if outcome != "succeed":
            raise RuntimeError(outcome)

    monkeypatch.setattr(Store, "commit", flaky_commit)
    for outcome in ("crash first", "crash after"):
        with pytest.raises(StreamingQueryException, match=f"RuntimeError: {outcome}"):
            table.catch_up(source.stream)
    table.catch_up(source.stream)
    assert Store(table.spark, table.root).version == 3


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (LiveFeatures, f"SELECT * EXCLUDE (upload_date) FROM {UPLOADS_SQL}"),
        (LiveTimeConversion, streams.STREAM_TIME_CONVERSION_SQL),
        (LiveHourlyFunnel, streams.STREAM_HOURLY_FUNNEL_SQL),
        (LiveTopBrands, streams.STREAM_TOP_BRANDS_SQL),
        (LiveSegments, segments_sql(UPLOADS_SQL)),
        (LiveSessions, streams.STREAM_USER_SESSIONS_SQL),
        (LiveCartOutcomes, streams.STREAM_CART_OUTCOMES_SQL),
    ],
    ids=["features", "conversion", "hours", "brands", "segments", "sessions", "carts"],
)
def test_results_match_sql_despite_out_of_order_input_and_crashes(
    spark, awkward_dir, inbox, root, monkeypatch, kind, sql
):
    table = kind(spark, root)
    feed_with_crashes(table, inbox, monkeypatch)
    assert_matches_sql(table.read(), awkward_dir, sql)


def test_live_intent_matches_batch_scoring(
    spark, awkward_dir, inbox, root, monkeypatch
):
    LiveIntent(spark, root).fit_model(history(spark, awkward_dir))
    table = LiveIntent(spark, root)
    feed_with_crashes(table, inbox, monkeypatch)
    batch_scores_df = table.model.score(
        leak_free_user_features(prepare(uploads(spark, awkward_dir)))
    )
    assert_rows_equal(table.read(), batch_scores_df.select(table.read().columns))
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONFIG)


@pytest.mark.parametrize(("asked", "made"), [(None, 11), (3, 3)])
def test_state_partition_count_uses_argument_or_session_default(
    spark, set_conf, inbox, root, asked, made
):
    set_conf("spark.sql.shuffle.partitions", "11")
    inbox.deliver([(None, *Interaction(event_type="purchase"))])
    LiveSegments(spark, root).catch_up(inbox.stream, state_stores=asked)
    assert LiveSegments(spark, root).read().count() == 1
    assert len(list(Path(root, "_checkpoint/state/0").glob("[0-9]*"))) == made
    assert spark.conf.get("spark.sql.shuffle.partitions") == "11"


@pytest.mark.parametrize(
    "kind", [LiveSessions, LiveCartOutcomes, LiveSegments, LiveTopBrands]
)
def test_micro_batches_do_not_leak_temporary_checkpoints(spark, inbox, root, kind):
    initial_checkpoints = list_checkpoints(spark)
    for hour in range(10):
        inbox.deliver(
            [
                (None, *Interaction(time_after(hours=hour), event_type))
                for event_type in ("cart", "purchase")
            ]
        )
    kind(spark, root).catch_up(inbox.stream, state_stores=1)
    assert (
        Store(spark, root).version == 10
        and list_checkpoints(spark) == initial_checkpoints
    )


def test_live_segments_runs_one_job_per_micro_batch(spark, inbox, root):
    for day in range(3):
        inbox.deliver([(None, *Interaction(time_after(days=day), "purchase"))])
    query = LiveSegments(spark, root).start(inbox.stream, state_stores=2)
    query.awaitTermination()
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    assert len(job_ids) == Store(spark, root).version == 3


def test_recency_uses_latest_valid_event_and_only_buyers_are_stored(spark, inbox, root):
    table = LiveSegments(spark, root)

    def ingest_and_score(*events):
        return inbox.feed(table, *events).select("user_id", "recency", "frequency")

    assert_rows_equal(ingest_and_score(), [])
    assert_rows_equal(
        ingest_and_score(Interaction(None, "purchase", user_id=2)), [(2, None, 1)]
    )
    assert_rows_equal(
        ingest_and_score(*[Interaction(BASE_TIME, "purchase")] * 2),
        [(1, 0, 2), (2, None, 1)],
    )
    expected_at_day_40 = [(1, 40, 2), (2, None, 1)]
    assert_rows_equal(
        ingest_and_score(Interaction(time_after(days=40), "view", user_id=3)),
        expected_at_day_40,
    )
    assert_rows_equal(
        ingest_and_score(Interaction(time_after(days=90), "purchase", user_id=None)),
        expected_at_day_40,
    )
    assert_rows_equal(
        ingest_and_score(Interaction(time_after(days=5), "view")), expected_at_day_40
    )
    assert_rows_equal(Store(spark, root).read(BUYERS).select("user_id"), [(1,), (2,)])


def test_redelivered_cart_events_are_deduplicated(spark, inbox, root):
    table = LiveCartOutcomes(spark, root)
    for _ in range(2):
        outcomes_df = inbox.feed(
            table, Interaction(BASE_TIME, "cart"), Interaction(BASE_TIME, "cart")
        )
    assert outcomes_df.count() == Store(spark, root).read(CART_EVENTS).count() == 1


def test_late_event_merges_two_sessions(spark, inbox, root):
    table = LiveSessions(spark, root)
    assert (
        inbox.feed(
            table, Interaction(BASE_TIME), Interaction(time_after(hours=1))
        ).count()
        == 2
    )
    sessions_df = inbox.feed(table, Interaction(time_after(minutes=30), "purchase"))
    assert_rows_equal(
        sessions_df, [(1, BASE_TIME, time_after(hours=1), 3, 2, 0, 1, 10.0)]
    )


def test_multi_day_session_is_extended_across_batches(spark, inbox, root):
    table = LiveSessions(spark, root)
    events = [Interaction(time_after(minutes=30 * i)) for i in range(500)]
    for batch in (events[:72], events[72:-1], events[-1:]):
        sessions_df = inbox.feed(table, *batch)
    assert_rows_equal(
        sessions_df.select("session_start", "total_events"), [(BASE_TIME, 500)]
    )


def test_purchase_matches_carts_regardless_of_arrival_order(spark, inbox, root):
    table = LiveCartOutcomes(spark, root)
    purchase_time = time_after(days=1)
    expired_cart_time = time_after(microseconds=-1)
    assert_rows_equal(
        inbox.feed(table, Interaction(BASE_TIME, "cart")),
        [(1, 1, BASE_TIME, None, "abandoned")],
    )
    assert_rows_equal(
        inbox.feed(table, Interaction(purchase_time, "purchase")),
        [(1, 1, BASE_TIME, purchase_time, "bought")],
    )
    outcomes_df = inbox.feed(
        table,
        Interaction(purchase_time, "cart"),
        Interaction(expired_cart_time, "cart"),
    )
    assert_rows_equal(
        outcomes_df.select("cart_time", "purchase_time"),
        [
            (expired_cart_time, None),
            (BASE_TIME, purchase_time),
            (purchase_time, purchase_time),
        ],
    )


def test_rows_more_than_three_days_late_are_quarantined(spark, inbox, root):
    table = LiveHourlyFunnel(spark, root)
    inbox.feed(table, Interaction(time_after(days=999)))
    late_event = Interaction(time_after(days=-1), "cart")
    hourly_df = inbox.feed(
        table, Interaction(time_after(minutes=59)), late_event, on=date(2024, 3, 7)
    )
    assert_rows_equal(
        hourly_df.select("window_start", "views", "carts", "late_rows"),
        [
            (time_after(days=999), 1, 0, 0),
            (BASE_TIME, 1, 0, 0),
            (time_after(days=-1), 0, 0, 1),
        ],
    )
    assert_rows_equal(table.late_rows(), [(date(2024, 3, 7), *late_event)])


def test_refund_promotes_runner_up_into_top_brands(spark, inbox, root):
    def make_purchase(brand, price):
        return Interaction(BASE_TIME, "purchase", brand=brand, price=price)

    table = LiveTopBrands(spark, root, k=1)
    assert_rows_equal(
        inbox.feed(table, make_purchase("a", 9.0), make_purchase("b", 5.0)).select(
            "brand"
        ),
        [("a",)] * 4,
    )
    assert_rows_equal(
        inbox.feed(table, make_purchase("a", -9.0)).select("brand"), [("b",)] * 4
    )


def test_running_stream_appends_to_backfilled_feature_table(spark, inbox, root):
    feature_table = FeatureTable(spark, root)
    feature_table.load_history(make_interactions_df(spark, [Interaction()]))
    query = LiveFeatures(spark, root).start(inbox.stream, every="100 milliseconds")
    try:
        for expected_count in (2, 3):
            inbox.deliver([(None, *Interaction())])
            query.processAllAvailable()
            assert feature_table.read().count() == expected_count
    finally:
        query.stop()


def test_table_rejects_batches_from_different_checkpoint(spark, inbox, root):
    store = Store(spark, root)
    store.progress.update(stream="an-earlier-stream", last_batch=7)
    store.commit()
    with pytest.raises(
        StreamingQueryException, match="checkpoint that is no longer there"
    ):
        inbox.feed(LiveFeatures(spark, root), Interaction())


def test_replay_delivers_complete_uploads_in_date_order(spark, awkward_dir, root):
    table = LiveTimeConversion(spark, root)
    view_counts = []
    uploads_df = uploads(spark, awkward_dir)
    for stream_df in replay_by_day(uploads_df, "upload_date"):
        table.catch_up(stream_df)
        view_counts.append(table.read().where("time_segment = 'all'").first().views)
    views_df = prepare(uploads_df).where("event_type = 'view'")
    cutoff_dates = ("2024-05-29", "2024-05-31", "2024-06-02")
    assert view_counts == [
        views_df.where(f"upload_date <= '{day}'").count() for day in cutoff_dates
    ]
