from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows_equal, list_checkpoints, count_shuffled_rows
from tillscope.sources.literals import create_literal_df
from tillscope.storage import files
from tillscope.storage import store as store_module
from tillscope.storage.scratch import (
    CHECKPOINT_SETTING,
    Checkpoints,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    spooled,
)
from tillscope.storage.store import REMOVED, Store, Table
from tillscope.storage.totals import upsert_aggregates

UNKEYED_TABLE = Table("plain", "id int, n bigint")
KEYED_TABLE = Table("keyed", "id int, n bigint", key=("id",))
PARTITIONED_TABLE = Table("daily", "day date, n bigint", key=("day",), filed_by="day")
TOMBSTONE_FIELD = f"{REMOVED} boolean"


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values, columns=UNKEYED_TABLE.columns: create_literal_df(
        spark, values, columns
    )


def test_commit_publishes_tables_and_progress_atomically(reopen, rows):
    store = reopen()
    store.add(UNKEYED_TABLE, rows((1, 1)))
    store.add(KEYED_TABLE, rows((2, 2)))
    store.progress["step"] = 1
    assert reopen().read(UNKEYED_TABLE).isEmpty() and not reopen().progress
    store.commit()
    assert_rows_equal(
        reopen().read(UNKEYED_TABLE).union(reopen().read(KEYED_TABLE)), [(1, 1), (2, 2)]
    )
    assert reopen().progress == {"step": 1}


def test_replace_preserves_earlier_snapshots_and_unrelated_files(
    reopen, rows, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    store = reopen()
    store.replace(UNKEYED_TABLE, rows((1, 1)))
    store.commit()
    snapshot_df = store.read(UNKEYED_TABLE)
    snapshot_dirs = store.folders(UNKEYED_TABLE)
    store.replace(UNKEYED_TABLE, rows((2, 2)))
    store.commit()
    assert_rows_equal(reopen().read(UNKEYED_TABLE), [(2, 2)])
    assert_rows_equal(snapshot_df, [(1, 1)])
    assert reopen().unused_folders() == snapshot_dirs
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upserts_and_deletes_survive_compaction(reopen, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    changes = [
        (1, 1, False),
        (None, 2, False),
        (1, 3, True),
        (None, 4, False),
        (1, 5, False),
    ]
    expected = {}
    for key, value, is_deleted in changes:
        store = reopen()
        store.add(
            KEYED_TABLE,
            rows(
                (key, value, is_deleted),
                columns=f"{KEYED_TABLE.columns}, {TOMBSTONE_FIELD}",
            ),
        )
        store.commit()
        expected[key] = value
        if is_deleted:
            del expected[key]
        assert_rows_equal(reopen().read(KEYED_TABLE), expected.items())
        assert len(reopen().folders(KEYED_TABLE)) <= 2


def test_second_concurrent_commit_fails(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    first_writer.add(UNKEYED_TABLE, rows((1, 1)))
    second_writer.add(UNKEYED_TABLE, rows((2, 2)))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert_rows_equal(reopen().read(UNKEYED_TABLE), [(1, 1)])


def test_store_opens_at_latest_version(reopen):
    for version in range(20):
        store = reopen()
        assert store.version == version
        store.commit()


def test_upsert_sums_aggregates_and_read_prunes_partitions(reopen, rows):
    def make_daily_df(*values):
        return rows(*values, columns=PARTITIONED_TABLE.columns)

    store = reopen()
    upsert_aggregates(
        store,
        PARTITIONED_TABLE,
        make_daily_df(("2024-03-04", 1), ("2024-03-05", 2)),
        sums=["n"],
    )
    upsert_aggregates(
        store,
        PARTITIONED_TABLE,
        make_daily_df(("2024-03-05", 10), ("0001-01-01", 20)),
        sums=["n"],
    )
    assert_rows_equal(
        store.read(PARTITIONED_TABLE),
        make_daily_df(("2024-03-04", 1), ("2024-03-05", 12), ("0001-01-01", 20)),
    )
    partition_df = store.read(
        PARTITIONED_TABLE, days=make_daily_df(("2024-03-05", 0)).select("day")
    )
    assert_rows_equal(partition_df, make_daily_df(("2024-03-05", 12)))
    assert {Path(file).parent.name for file in partition_df.inputFiles()} == {
        "day=2024-03-05"
    }


def test_compaction_rewrites_only_fragmented_partitions(reopen, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    log_table = Table("log", PARTITIONED_TABLE.columns, filed_by="day")
    cold_rows = [("2024-03-04", 0), ("+10000-01-01", 0), (None, 0)]
    hot_rows = [("2024-03-05", i) for i in range(3)]
    store = reopen()
    for batch in ([*cold_rows, hot_rows[0]], hot_rows[1:2], hot_rows[2:]):
        store.add(log_table, rows(*batch, columns=log_table.columns))
        assert store.last_write(log_table).count() == len(batch)
        store.commit()

    store = reopen()
    assert_rows_equal(
        store.read(log_table).selectExpr("string(day)", "n"), cold_rows + hot_rows
    )
    assert len(store.folders(log_table)) == 2
    first_dir, *other_dirs = store.unused_folders()
    assert (
        first_dir == f"{store.folders(log_table)[0]}/day=2024-03-05"
        and len(other_dirs) == 2
    )
    far_future_df = store.read(
        log_table, days=rows(cold_rows[1], columns=log_table.columns).select("day")
    )
    assert_rows_equal(far_future_df.selectExpr("string(day)", "n"), cold_rows[1:])


def test_unkeyed_rows_are_compacted_only_once(reopen, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 1)
    store, dirs_after_write = reopen(), []
    for i in range(4):
        store.add(UNKEYED_TABLE, rows((i, 1)))
        dirs_after_write.append(store.folders(UNKEYED_TABLE))
    assert [len(dirs) for dirs in dirs_after_write] == [
        1,
        1,
        2,
        2,
    ] and dirs_after_write[1][0] == dirs_after_write[3][0]
    assert_rows_equal(store.read(UNKEYED_TABLE), [(i, 1) for i in range(4)])


def test_compaction_drops_fully_deleted_partition(reopen, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 1)
    store = reopen()
    for is_deleted in (False, True):
        store.add(
            PARTITIONED_TABLE,
            rows(
                ("2024-03-04", 1, is_deleted),
                columns=f"{PARTITIONED_TABLE.columns}, {TOMBSTONE_FIELD}",
            ),
        )
    assert store.read(PARTITIONED_TABLE).isEmpty() and not store.folders(
        PARTITIONED_TABLE
    )


def test_spooled_files_are_cleaned_up_on_failure(rows):
    with pytest.raises(ZeroDivisionError), spooled(rows((1, 1))) as spooled_df:
        assert_rows_equal(spooled_df, [(1, 1)])
        spool_dir = Path(urlparse(spooled_df.inputFiles()[0]).path).parent
        assert spool_dir.exists()
        raise ZeroDivisionError
    assert not spool_dir.exists() and spool_dir.parent.exists()


def test_checkpoint_context_cleans_up_only_its_own_checkpoints(spark, rows):
    external_df = materialize(rows((1, 1)))
    initial_checkpoints = list_checkpoints(spark)
    with pytest.raises(ValueError), Checkpoints() as checkpoints:
        first_df = checkpoints.keep(external_df)
        second_df = checkpoints.keep(rows((2, 2)))
        checkpoints.release(first_df)
        assert (
            len(list_checkpoints(spark) - initial_checkpoints) == second_df.count() == 1
        )
        checkpoints.release(external_df)
    assert list_checkpoints(spark) == initial_checkpoints and external_df.count() == 1


def test_upsert_shuffles_only_rows_with_changed_keys(
    spark, reopen, cluster_plans, monkeypatch
):
    def make_ones_df(num_rows):
        return spark.range(num_rows).selectExpr("int(id)", "1L AS n")

    store = reopen()
    for _ in range(2):
        store.add(KEYED_TABLE, make_ones_df(100_000))
    shuffled_row_counts = []
    monkeypatch.setattr(
        store,
        "add",
        lambda _, merged_df: shuffled_row_counts.append(count_shuffled_rows(merged_df)),
    )
    upsert_aggregates(store, KEYED_TABLE, make_ones_df(10), sums=["n"])
    assert shuffled_row_counts == [pytest.approx(40, abs=4)]


def test_key_must_include_partition_column():
    with pytest.raises(ValueError, match="must include day"):
        Table("broken", "id int, day date", key=("id",), filed_by="day")


class StubSession:
    """Session stub for varying the checkpoint directory, which is fixed once Spark starts."""

    def __init__(self, master, conf):
        self.master, self.conf, self.sparkContext, self.folder = (
            master,
            conf,
            self,
            None,
        )

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def test_scratch_path_uses_configured_checkpoint_dir():
    session = StubSession("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/checkpoints/"})
    assert new_scratch_path(session, "test").startswith(
        "hdfs:///shared/checkpoints/tillscope/test-"
    )


def test_checkpoint_setting_is_optional_in_local_mode():
    session = StubSession("local[2]", {})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session) == session.folder


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_setting_is_required_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(StubSession(master, {}))


def test_appends_are_visible_on_object_store_without_flush_support(spark, monkeypatch):
    class FakeObjectStore:
        def create(self, path, overwrite):
            self.pending = b""
            return self

        def hasCapability(self, name):
            return False

        def write(self, content):
            self.pending += content

        def close(self):
            self.visible = self.pending

    log_path = files.SharedPath(spark, "run.log")
    bucket = FakeObjectStore()
    monkeypatch.setattr(log_path, "_fs", bucket)
    monkeypatch.setattr(files, "is_instance_of", lambda *_: False)
    with log_path.growing() as append:
        append("one\n")
        assert bucket.visible == b"one\n"
        append("two\n")
        assert bucket.visible == b"one\ntwo\n"
