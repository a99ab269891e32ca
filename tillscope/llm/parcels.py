"""Batch small numeric records into messages for shuffling: one Spark row per sender and target.

Each row adds about 20 bytes and a microsecond to every shuffle, several times the cost of the word
or bigram it would represent. A batched record takes only a few bytes. Messages are serialised and
deserialised column by column, so even single-record messages cost no more than plain rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from tillscope.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
)
from tillscope.llm.tasks import Batches, Columns, map_groups, map_partitions

_MESSAGE_SCHEMA = (
    "kind string, target long, sender long, records long, layout string, payload binary, "
    "tally array<double>"
)

# Compression is worthwhile above this mean payload size. It is flagged by a prefix on ``layout``.
_COMPRESSION_THRESHOLD_BYTES = 1024
_COMPRESSED_FLAG = "z"


@dataclass(frozen=True)
class MessageType:
    """A named record schema. Its ``fields`` are integers, or floats if ``fractions`` is set."""

    name: str
    fields: tuple[str, ...]
    fractions: bool = False

    def send(
        self,
        targets: int | np.ndarray,
        sender: int,
        *arrays: np.ndarray,
        tally: Sequence = (),
    ) -> Columns:
        """Serialise records, given as one array per field, into one message per target.

        ``targets`` is a single target or one per record, and equal targets must be contiguous. Each
        message also carries a copy of ``tally`` for Spark to aggregate.
        """
        if np.ndim(targets):
            offsets = find_run_offsets(targets)
            targets = targets[offsets[:-1]]
        else:
            offsets, targets = np.array([0, len(arrays[0])]), [targets]
        layout = "".join(
            "f" if self.fractions else _smallest_dtype(array).char for array in arrays
        )
        records = np.rec.fromarrays(arrays, self._record(layout))
        if records.nbytes > _COMPRESSION_THRESHOLD_BYTES * len(targets):
            payloads, layout = _compress(records, offsets), _COMPRESSED_FLAG + layout
        else:
            payloads = to_binary_array(records, offsets)

        kind, sender, layout = (
            pa.repeat(value, len(targets)) for value in (self.name, sender, layout)
        )
        repeated_tally = [list(map(float, tally))] * len(targets)
        return kind, targets, sender, np.diff(offsets), layout, payloads, repeated_tally

    def read(self, inbox: pa.Table) -> list[np.ndarray]:
        """Deserialise a target's messages of this type into one array per field, in sender order."""
        messages = inbox.filter(pc.equal(inbox["kind"], self.name))
        counts = messages["records"].to_numpy()
        offsets = lengths_to_offsets(counts)
        arrays = np.empty(
            (len(self.fields), offsets[-1]), float if self.fractions else np.int64
        )
        for layout in messages["layout"].unique().to_pylist():
            message_indices = np.flatnonzero(pc.equal(messages["layout"], layout))
            payloads = messages["payload"].take(message_indices)
            record_dtype = self._record(layout.removeprefix(_COMPRESSED_FLAG))
            if layout.startswith(_COMPRESSED_FLAG):
                records = _decompress(payloads.to_pylist(), record_dtype)
            else:
                records = flatten_bytes(payloads)[0].view(record_dtype)
            record_indices = concat_ranges(
                offsets[message_indices], counts[message_indices]
            )
            for array, field in zip(arrays, self.fields):
                array[record_indices] = records[field]
        return list(arrays)

    def senders(self, inbox: pa.Table) -> np.ndarray:
        """Return the sender of each record, in the same order as :meth:`read`."""
        messages = inbox.select(["sender", "records"]).filter(
            pc.equal(inbox["kind"], self.name)
        )
        return messages["sender"].to_numpy().repeat(messages["records"].to_numpy())

    def _record(self, layout: str) -> np.dtype:
        return np.dtype(list(zip(self.fields, layout, strict=True)))


# Takes a target id and the messages addressed to it, and yields output rows.
MessageHandler = Callable[[int, pa.Table], Iterable[Columns]]


def send_messages(
    df: DataFrame, producer: Callable[[Batches], Iterable[Columns]]
) -> DataFrame:
    """Apply ``producer`` to each partition and return the messages it emits."""
    return map_partitions(df, producer, _MESSAGE_SCHEMA)


def relay_messages(handler: MessageHandler, *message_dfs: DataFrame) -> DataFrame:
    """Apply ``handler`` to each target's messages and return the new messages it emits."""
    return receive_messages(handler, _MESSAGE_SCHEMA, *message_dfs)


def receive_messages(
    handler: MessageHandler, schema: str, *message_dfs: DataFrame
) -> DataFrame:
    """Apply ``handler`` to each target's messages and return the rows it yields."""

    def handle_inbox(inbox: pa.Table) -> Iterable[Columns]:
        return handler(inbox["target"][0].as_py(), inbox.sort_by("sender"))

    messages = reduce(DataFrame.unionByName, message_dfs).drop("tally")
    return map_groups(messages, ["target"], handle_inbox, schema)


def filter_by_type(messages: DataFrame, *message_types: MessageType) -> DataFrame:
    return messages.where(
        col("kind").isin([message_type.name for message_type in message_types])
    )


def route_to_senders(messages: DataFrame) -> DataFrame:
    """Swap ``target`` and ``sender`` to route each message back to its sender."""
    return messages.withColumns({"target": col("sender"), "sender": col("target")})


def sum_tallies(messages: DataFrame, num_entries: int) -> list[float]:
    """Sum the first ``num_entries`` values of ``tally`` element-wise across all messages."""
    sums = messages.agg(*(F.sum(get("tally", i)) for i in range(num_entries))).first()
    return [total or 0.0 for total in sums]


def _compress(records: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each payload with zstd, transposing it into byte planes for a better ratio."""
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = np.frombuffer(records, np.uint8).reshape(-1, records.itemsize)
    return [compress(rows[start:stop].T.tobytes()) for start, stop in pairwise(offsets)]


def _decompress(payloads: list[bytes], record_dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (np.frombuffer(decompress(payload), np.uint8) for payload in payloads)
    columns = np.hstack([plane.reshape(record_dtype.itemsize, -1) for plane in planes])
    return np.stack(columns, axis=1).view(record_dtype).ravel()


def _smallest_dtype(array: np.ndarray) -> np.dtype:
    if array.min(initial=0) < 0:
        return np.dtype(np.int64)
    return np.min_scalar_type(int(array.max(initial=0)))
