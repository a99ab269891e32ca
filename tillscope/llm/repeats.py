"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

The suffix array of a corpus does not fit in one task, so the sliding windows of all texts are
partitioned by anchor. Identical windows always have the same anchor.

1. Shuffle the anchors without the text. A run of windows with a unique anchor cannot repeat.
2. Extract the remaining runs as passages, deduplicating and counting identical ones.
3. Split hot anchors, which have too many distinct passages (e.g. at the edge of licence
   boilerplate), using longer anchors. The longest is the whole window, so this terminates without
   dropping data.
4. Build one suffix array over the passages of each anchor, in which identical windows are adjacent.

Hashes are only used to co-locate windows. Equality is always checked on their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from tillscope.llm import corpus
from tillscope.llm.anchors import find_anchor_runs
from tillscope.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
)
from tillscope.llm.suffix_arrays import suffix_arrays
from tillscope.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    rebatch_by_bytes,
    rebatch_by_group,
)
from tillscope.operators.joins import join_summary
from tillscope.storage.scratch import Checkpoints, materialize

MIN_LENGTH = 200

# Maximum number of passages in one suffix array.
MAX_PASSAGES_PER_ANCHOR = 12

CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)

# Composite key of two hashes that identifies a distinct text.
_KEY_COLUMNS = ["key_a", "key_b"]
_RUN_COLUMNS = ["start", "windows", "anchor", "periodic"]
_RANGES_SCHEMA = "key_a long, key_b long, start int, windows int"
_RUNS_SCHEMA = f"{_RANGES_SCHEMA}, anchor long, periodic boolean"
_PASSAGES_SCHEMA = f"{_RUNS_SCHEMA}, copies long, body binary"

_BYTES_PER_BATCH = 4 << 20
_PASSAGES_PER_BATCH = 60_000
_SORT_BYTES_PER_BATCH = 1 << 19


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_passages: int = MAX_PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove repeated substrings and return one ``CLEANED_SCHEMA`` row per document.

    A byte of the UTF-8 text is removed if it falls in a window of ``min_length`` bytes that also
    occurs elsewhere, in another row or in the same one, including overlaps. Repeats are detected on
    the input and every occurrence is removed, so duplicate rows lose all their text. Texts shorter
    than ``min_length``, including null and empty ones, have nothing removed.

    ``spans`` holds the maximal removed byte ranges, with exclusive ends. ``kept`` holds the
    remaining bytes, which may not be valid UTF-8 because a span can end inside a character.
    """
    if min_length < 1 or max_passages < 1:
        raise ValueError("the length and the number of passages must be positive")
    texts = docs.select(
        corpus.doc_id(), corpus.text_or_empty().cast("binary").alias("body")
    )
    texts = texts.withColumns(
        {name: xxhash64(lit(name), "body") for name in _KEY_COLUMNS}
    )
    initial_choices, *split_choices = sorted(
        {max(min_length // 2, 1), max(min_length // 16, 1), 1}, reverse=True
    )

    with Checkpoints() as checkpoints:
        candidates = checkpoints.keep(
            _find_candidate_runs(texts, min_length, initial_choices)
        )
        passages = _extract_candidate_passages(texts, candidates, min_length)
        split_passages = _split_hot_anchors(
            passages, min_length, split_choices, max_passages, checkpoints
        )
        sorted_passages = split_passages.repartition("anchor").sortWithinPartitions(
            "anchor"
        )
        unique_ranges = (
            map_partitions(
                sorted_passages,
                partial(_find_unique_windows, min_length),
                _RANGES_SCHEMA,
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(collect_list(struct("start", "windows")).alias("cleared"))
        )
        is_single_copy = col("copies") == 1
        repeat_summary = materialize(
            candidates.join(unique_ranges, _KEY_COLUMNS, "left").select(
                *_KEY_COLUMNS,
                "copies",
                (~is_single_copy).alias("copied"),
                *(
                    when(is_single_copy, col(name)).alias(name)
                    for name in ("runs", "cleared")
                ),
            )
        )
    annotated = join_summary(texts, repeat_summary, _KEY_COLUMNS, "copies").drop(
        *_KEY_COLUMNS
    )
    return map_partitions(
        annotated, partial(_remove_repeated_windows, min_length), CLEANED_SCHEMA
    )


def _find_candidate_runs(texts: DataFrame, length: int, choices: int) -> DataFrame:
    """Return ``copies``, ``first_id`` and the possibly repeated ``runs`` of each distinct text."""
    runs = map_partitions(
        texts.where(F.length("body") >= length).drop("doc_id"),
        partial(_list_runs, length, choices),
        f"{_RUNS_SCHEMA}, shared boolean, salt long",
    )
    anchor_window = Window.partitionBy("anchor", "salt")
    run_id = xxhash64(*_KEY_COLUMNS, "start")
    occurs_elsewhere = F.min(run_id).over(anchor_window) < F.max(run_id).over(
        anchor_window
    )
    candidate_runs = (
        runs.withColumn("elsewhere", occurs_elsewhere)
        .where(col("shared") | col("periodic") | col("elsewhere"))
        .groupBy(*_KEY_COLUMNS)
        .agg(collect_set(struct(*_RUN_COLUMNS)).alias("runs"))
    )
    copy_counts = texts.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return copy_counts.join(candidate_runs, _KEY_COLUMNS, "left")


def _list_runs(length: int, choices: int, batches: Batches) -> Iterator[Columns]:
    """Yield the anchor runs of the distinct texts in a partition.

    An anchor that repeats within the partition is marked ``shared``. One of its runs stays unsalted
    so that other partitions can match it. The rest get a ``salt`` to avoid skew on hot anchors.
    """
    seen_keys = set()
    shared_anchors = np.zeros(0, np.int64)
    for texts in rebatch_by_bytes(batches, "body", _BYTES_PER_BATCH):
        keys = zip(*(texts[name].to_pylist() for name in _KEY_COLUMNS))
        new_rows_by_key = {
            key: row for row, key in enumerate(keys) if key not in seen_keys
        }
        seen_keys.update(new_rows_by_key)
        texts = texts.take(np.fromiter(new_rows_by_key.values(), np.int64))
        runs = find_anchor_runs(*flatten_bytes(texts["body"]), length, choices)

        anchors, first_idx, inverse_idx, counts = np.unique_all(runs.anchor)
        already_shared = np.isin(anchors, shared_anchors, assume_unique=True)
        shared_anchors = np.union1d(shared_anchors, anchors[counts > 1])
        key_a, key_b = (texts[name].to_numpy()[runs.text] for name in _KEY_COLUMNS)
        salt = key_a.copy()
        salt[first_idx[~already_shared]] = 0
        yield key_a, key_b, *runs[1:], (already_shared | (counts > 1))[
            inverse_idx
        ], salt


def _extract_candidate_passages(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of the candidate runs from one copy of each text."""

    def extract_passages(batches: Batches) -> Iterator[Columns]:
        for rows in rebatch_by_bytes(batches, "body", _BYTES_PER_BATCH):
            yield from _slice_passages(
                rows, length, *_fields(rows["runs"], *_RUN_COLUMNS)
            )

    # The id in the join key distinguishes copies of a text. Hashing it makes the join null-safe.
    with_runs = candidates.where(col("runs").isNotNull()).withColumn(
        "owner", xxhash64("first_id")
    )
    sources = texts.withColumn("owner", xxhash64("doc_id")).join(
        with_runs, [*_KEY_COLUMNS, "owner"]
    )
    return map_partitions(
        sources.select(*_KEY_COLUMNS, "copies", "body", "runs"),
        extract_passages,
        _PASSAGES_SCHEMA,
    )


def _split_hot_anchors(
    passages: DataFrame,
    length: int,
    split_choices: list[int],
    max_passages: int,
    checkpoints: Checkpoints,
) -> DataFrame:
    """Return distinct passages covering the same windows, at most ``max_passages`` per anchor.

    Deduplication keeps at most one source location, since only single-copy passages need it.
    """
    within_limit = []
    for choices in [*split_choices, None]:
        passages = checkpoints.keep(
            passages.groupBy("anchor", "body").agg(
                F.sum("copies").alias("copies"),
                *(
                    F.max(name).alias(name)
                    for name in (*_KEY_COLUMNS, "start", "periodic")
                ),
            )
        )
        if choices is None:
            break
        hot_anchors = checkpoints.keep(
            passages.groupBy("anchor").count().where(col("count") > max_passages)
        )
        if not (num_hot := hot_anchors.count()):
            break
        hot_anchors = corpus.broadcast_if_small(hot_anchors, num_hot)
        within_limit.append(passages.join(hot_anchors, "anchor", "left_anti"))
        over_limit = passages.join(hot_anchors, "anchor", "left_semi")
        passages = map_partitions(
            over_limit, partial(_reanchor_passages, length, choices), _PASSAGES_SCHEMA
        )
    return reduce(DataFrame.unionByName, within_limit, passages)


def _reanchor_passages(
    length: int, choices: int, batches: Batches
) -> Iterator[Columns]:
    for passages in rebatch_by_bytes(batches, "body", _BYTES_PER_BATCH):
        runs = find_anchor_runs(*flatten_bytes(passages["body"]), length, choices)
        yield from _slice_passages(passages, length, *runs)


def _slice_passages(
    sources: pa.Table, length: int, *runs: np.ndarray
) -> Iterator[Columns]:
    """Slice one passage per run from ``sources``: full texts, or passages with a ``start``."""
    bodies = sources["body"].to_pylist()
    for offset in range(0, len(runs[0]), _PASSAGES_PER_BATCH):
        source_idx, start, windows, anchor, periodic = (
            c[offset : offset + _PASSAGES_PER_BATCH] for c in runs
        )
        slices = zip(
            source_idx.tolist(), start.tolist(), (start + windows + length - 1).tolist()
        )
        body = [bodies[row][begin:end] for row, begin, end in slices]
        source_rows = sources.select([*_KEY_COLUMNS, "copies"]).take(source_idx)
        if "start" in sources.column_names:
            start = start + sources["start"].to_numpy()[source_idx]
        yield *source_rows.columns[:2], start, windows, anchor, periodic, source_rows[
            "copies"
        ], body


def _find_unique_windows(length: int, batches: Batches) -> Iterator[Columns]:
    """Yield the ranges of windows that occur only once. Passages must be sorted by anchor."""
    for passages in rebatch_by_group(batches, ["anchor"], _PASSAGES_PER_BATCH):
        group_offsets = find_run_offsets(passages["anchor"].to_numpy())
        group_starts = group_offsets[:-1]
        counts = np.diff(group_offsets)
        sizes = pc.binary_length(passages["body"]).to_numpy()
        has_single_copy = np.logical_or.reduceat(
            passages["copies"].to_numpy() == 1, group_starts
        )
        may_repeat = (counts > 1) | passages["periodic"].to_numpy()[group_starts]

        unique_rows = group_starts[has_single_copy & ~may_repeat]
        yield *passages.select([*_KEY_COLUMNS, "start"]).take(
            unique_rows
        ).columns, sizes[unique_rows] - length + 1

        # The suffix arrays of a batch are built in lockstep, so batch anchors of similar size.
        anchors = np.flatnonzero(has_single_copy & may_repeat)
        anchor_sizes = np.add.reduceat(sizes, group_starts)
        anchors = anchors[np.argsort(anchor_sizes[anchors])]
        batch_ids = anchor_sizes[anchors].cumsum() // _SORT_BYTES_PER_BATCH
        for begin, end in pairwise(find_run_offsets(batch_ids)):
            batch_anchors = anchors[begin:end]
            batch = passages.take(
                concat_ranges(group_starts[batch_anchors], counts[batch_anchors])
            )
            yield _compare_adjacent_suffixes(
                batch, lengths_to_offsets(counts[batch_anchors]), length
            )


def _compare_adjacent_suffixes(
    passages: pa.Table, group_offsets: np.ndarray, length: int
) -> Columns:
    """Find unique window ranges by comparing adjacent entries in each group's suffix array."""
    content, offsets = flatten_bytes(passages["body"])
    sizes = np.diff(offsets)
    is_window_start = np.arange(len(content)) <= (offsets[1:] - length).repeat(sizes)
    order = suffix_arrays(content, offsets[group_offsets])
    order = order[is_window_start[order]]
    windows = sliding_window_view(content, length)[order].view(f"S{length}").ravel()
    equals_next = windows[:-1] == windows[1:]

    is_unique = is_window_start & (passages["copies"].to_numpy() == 1).repeat(sizes)
    is_unique[order[:-1][equals_next]] = is_unique[order[1:][equals_next]] = False
    passage_idx = np.arange(len(sizes)).repeat(sizes)
    run_offsets = find_run_offsets(is_unique, passage_idx)
    is_unique_run = is_unique[run_offsets[:-1]]
    run_starts = run_offsets[:-1][is_unique_run]
    key_a, key_b, start = (
        passages[name].to_numpy()[passage_idx[run_starts]]
        for name in (*_KEY_COLUMNS, "start")
    )
    return (
        key_a,
        key_b,
        start + run_starts - offsets[passage_idx[run_starts]],
        np.diff(run_offsets)[is_unique_run],
    )


def _remove_repeated_windows(length: int, batches: Batches) -> Iterator[Columns]:
    """Remove all windows of duplicate texts, and all candidate windows not found to be unique."""
    for docs in rebatch_by_bytes(batches, "body", _BYTES_PER_BATCH):
        content, offsets = flatten_bytes(docs["body"])
        sizes = np.diff(offsets)
        duplicate_rows = np.flatnonzero(docs["copied"].to_numpy() & (sizes >= length))
        # Difference array: +1 at the start of a range of repeated windows, -1 at its exclusive end.
        # One padding element after each text prevents spans of adjacent texts from merging.
        deltas = np.zeros(len(content) + len(sizes), np.int8)
        padded_starts = offsets[:-1] + np.arange(len(sizes))
        for sign, (doc_idx, start, windows) in (
            (1, (duplicate_rows, 0, sizes[duplicate_rows] - length + 1)),
            (1, _fields(docs["runs"], "start", "windows")),
            (-1, _fields(docs["cleared"], "start", "windows")),
        ):
            deltas[padded_starts[doc_idx] + start] += sign
            deltas[padded_starts[doc_idx] + start + windows] -= sign
        start = np.flatnonzero(deltas > 0)
        end = np.flatnonzero(deltas < 0) + length - 1
        merge_idx = np.flatnonzero(start[1:] <= end[:-1])
        start = np.delete(start, merge_idx + 1)
        end = np.delete(end, merge_idx)

        span_offsets = np.append(np.searchsorted(start, padded_starts), len(start))
        doc_idx = np.arange(len(sizes)).repeat(np.diff(span_offsets))
        relative_bounds = [start - padded_starts[doc_idx], end - padded_starts[doc_idx]]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        split_points = np.concatenate(
            [
                [0],
                np.column_stack([start - doc_idx, end - doc_idx]).ravel(),
                offsets[-1:],
            ]
        )
        keep_mask = (np.arange(len(split_points) - 1) % 2 == 0).repeat(
            np.diff(split_points)
        )
        kept_bytes = to_binary_array(
            content[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
        )
        yield docs["doc_id"], sizes, pa.LargeListArray.from_arrays(
            span_offsets, spans
        ), kept_bytes


def _fields(lists: pa.ChunkedArray, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices, followed by one array per named field."""
    row_idx = np.arange(len(lists)).repeat(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    structs = pc.list_flatten(lists)
    return [row_idx, *(pc.struct_field(structs, name).to_numpy() for name in names)]
