"""Parquet tables with atomic commits.

Spark's ``overwrite`` deletes the old data before the new data exists, and a retried ``append``
duplicates rows. Here every write goes to its own directory and becomes visible only once a commit
file references it::

    <root>/<table>/write=<version>-<id>/[<date column>=<day>/]part-*.parquet
    <root>/_commits/<version>.json

The commit file also records the job's progress, such as the uploads applied so far, so data and
progress stay consistent after a crash. Nothing is deleted: :meth:`Store.unused_folders` lists what
a retention policy may remove. A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillscope.operators.joins import prefilter_by_keys
from tillscope.sources.literals import create_empty_df
from tillscope.storage.files import SharedPath

# Optional boolean tombstone column for writes to a keyed table: true deletes the row's key.
REMOVED = "removed"

# A partition, or an unpartitioned table, is compacted when it exceeds this many directories.
MAX_FOLDERS = 16

_WRITE = "write"
_MERGED = "-merged"

# Spark's partition name for rows with a null date.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"

# Maps each partition to its writes, oldest first. An unpartitioned table has the single key "".
Writes = dict[str, list[str]]


@dataclass(frozen=True)
class Table:
    """A table definition: DDL ``columns``, unique ``key`` and date partition column ``filed_by``.

    Rows in each partition's files are sorted by ``day_order`` to enable data skipping.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    filed_by: str | None = None
    day_order: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.key and self.filed_by and self.filed_by not in self.key:
            raise ValueError(f"the key of {self.name} must include {self.filed_by}")

    @property
    def column_names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names


class Store:
    """The latest committed snapshot of the tables under ``root``, plus this instance's writes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.version = self._last_version()
        state = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.progress: dict[str, Any] = state.get("progress", {})
        self._tables: dict[str, Writes] = state.get("tables", {})
        self._last_writes: dict[str, Writes] = {}
        self._uncommitted = 0

    def read(
        self, table: Table, days: DataFrame | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        ``days``, a DataFrame with one date column, prunes listing and reading to those partitions
        and the null partition. The distinct dates are collected; the calendar bounds their number.
        ``keys`` applies an approximate prefilter that drops nearly all other keys before a shuffle.
        """
        writes = self._tables.get(table.name, {})
        if writes and days is not None:
            requested_days = days.distinct().select(days[0].cast("string")).collect()
            partitions = {
                f"{table.filed_by}={day}" for (day,) in [*requested_days, (_NO_DAY,)]
            }
            writes = {day: names for day, names in writes.items() if day in partitions}
        return self._rows(table, writes, keys)

    def last_write(self, table: Table) -> DataFrame:
        """Return the rows from this instance's most recent write to the table."""
        return self._rows(table, self._last_writes[table.name])

    def replace(self, table: Table, df: DataFrame, balanced: bool = False) -> None:
        """Overwrite the table with ``df``."""
        self._tables[table.name] = {}
        self.add(table, df, balanced)

    def add(self, table: Table, df: DataFrame, balanced: bool = False) -> None:
        """Append ``df`` without modifying existing files.

        For a keyed table this is an upsert, and keys must be unique in ``df``. Set ``balanced``
        to skip the shuffle if ``df`` is already rebalanced by the partition column.
        """
        new_writes = self._last_writes[table.name] = self._write(
            table, df, balanced=balanced
        )
        writes = self._tables.setdefault(table.name, {})
        writes.update(
            {day: writes.get(day, []) + names for day, names in new_writes.items()}
        )
        self._merge_crowded_days(table)

    def commit(self) -> None:
        """Commit pending writes and ``progress``. Fails if another writer committed first."""
        state = {"tables": self._tables, "progress": self.progress}
        self._commit_file(self.version + 1).write_text(json.dumps(state, indent=1))
        self.version += 1
        self._uncommitted = 0

    def folders(self, table: Table) -> list[str]:
        """Return the table's active write directories, oldest first."""
        names = set().union(*self._tables.get(table.name, {}).values())
        return [f"{self.root}/{table.name}/{name}" for name in sorted(names)]

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes. Call only while no job runs."""
        unused_paths = []
        for table, writes in self._tables.items():
            for name in (self.root / table).names():
                path = self.root / table / name
                active_days = {day for day, names in writes.items() if name in names}
                if not active_days and name.startswith(f"{_WRITE}="):
                    unused_paths.append(str(path))
                elif any(active_days):
                    unused_paths += [
                        f"{path}/{day}"
                        for day in path.names()
                        if day not in active_days
                    ]
        return unused_paths

    def _merge_crowded_days(self, table: Table) -> None:
        """Compact partitions with more than ``MAX_FOLDERS`` eligible writes.

        Rows in an unkeyed table are never superseded, so its compacted writes are not rewritten.
        """
        writes = self._tables[table.name]
        to_compact = {}
        for day, names in writes.items():
            eligible = [
                name for name in names if table.key or not name.endswith(_MERGED)
            ]
            if len(eligible) > MAX_FOLDERS:
                to_compact[day] = eligible
        if not to_compact:
            return
        compacted = self._write(table, self._rows(table, to_compact), _MERGED)
        for day, eligible in to_compact.items():
            writes[day] = [
                name for name in writes[day] if name not in eligible
            ] + compacted.get(day, [])
            if not writes[day]:
                del writes[day]

    def _write(
        self, table: Table, df: DataFrame, suffix: str = "", balanced: bool = False
    ) -> Writes:
        self._uncommitted += 1
        sequence_id = f"{self.version + 1:010d}-{self._uncommitted:04d}"
        name = f"{_WRITE}={sequence_id}-{uuid.uuid4().hex[:12]}{suffix}"
        path = self.root / f"{table.name}/{name}"
        df = df.select(*table.column_names, *({REMOVED} & set(df.columns)))
        if not table.filed_by:
            df.write.parquet(str(path))
            return {"": [name]}
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        (
            (df if balanced else df.hint("rebalance", table.filed_by))
            .sortWithinPartitions(table.filed_by, *table.day_order)
            .write.partitionBy(table.filed_by)
            .parquet(str(path))
        )
        return {day: [name] for day in path.names()}

    def _rows(
        self, table: Table, writes: Writes, keys: DataFrame | None = None
    ) -> DataFrame:
        if not writes:
            return create_empty_df(self.spark, table.columns)
        base_path = f"{self.root}/{table.name}"
        df = (
            self.spark.read.schema(
                f"{table.columns}, {REMOVED} boolean, {_WRITE} string"
            )
            .option("basePath", base_path)
            .parquet(
                *(
                    f"{base_path}/{name}/{day}"
                    for day, names in writes.items()
                    for name in names
                )
            )
        )
        if keys is not None:
            df = prefilter_by_keys(df, keys)
        if table.key and any(len(names) > 1 for names in writes.values()):
            is_newest = col(_WRITE) == F.max(_WRITE).over(
                Window.partitionBy(*table.key)
            )
            df = df.withColumn("is_newest", is_newest).where("is_newest")
        if table.key:
            df = df.where(~col(REMOVED).eqNullSafe(True))
        return df.select(*table.column_names)

    def _commit_file(self, version: int) -> SharedPath:
        return self.root / f"_commits/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list all commit files.
        """
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda v: not self._commit_file(v).exists()
        )


def publish(df: DataFrame, table: Table, root: str) -> DataFrame:
    """Overwrite ``table`` under ``root`` with ``df``, commit, and return the stored rows."""
    store = Store(df.sparkSession, root)
    store.replace(table, df)
    store.commit()
    return store.read(table)
