"""Upsert partial aggregates into a stored aggregate table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, zeroifnull

from tillscope.storage.scratch import Checkpoints
from tillscope.storage.store import Store, Table


def upsert_aggregates(
    store: Store,
    table: Table,
    updates: DataFrame,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> None:
    """Merge ``updates``, which must have one row per key, into the stored aggregates.

    Columns in ``sums`` are added, columns in ``maxima`` take the greater value, and all others
    keep their stored value (null for a new key). Only rows for the updated keys are shuffled and
    written. If the table is partitioned by date, only the affected partitions are read.
    """
    with Checkpoints() as checkpoints:
        if store.folders(table):
            updates = checkpoints.keep(updates)
        days = updates.select(table.filed_by) if table.filed_by else None
        existing = store.read(table, days, keys=updates.select(*table.key))
        other_cols = [
            name
            for name in existing.columns
            if name not in (*table.key, *sums, *maxima)
        ]
        old = existing.alias("old")
        new = updates.alias("new")
        merged = new.join(old, list(table.key), "left").select(
            *table.key,
            *(
                (col(f"new.{name}") + zeroifnull(f"old.{name}")).alias(name)
                for name in sums
            ),
            *(greatest(f"new.{name}", f"old.{name}").alias(name) for name in maxima),
            *(f"old.{name}" for name in other_cols),
        )
        store.add(table, merged)
