"""Assign each sliding window of a text an anchor that depends only on the window's bytes.

The anchor is the window's minimizer: the smallest hash among its fixed-length substrings, or k-grams
(Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor regardless of position,
and adjacent windows usually share an anchor, so a text splits into a small number of runs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillscope.llm.arrays import concat_ranges, find_run_offsets

# Small enough for the arrays of one batch to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 16

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an ``anchor``: ``windows`` of them from ``start`` in ``text``.

    A run is ``periodic`` if its anchor occurs more than once. Only such runs can contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, num_kgrams: int
) -> AnchorRuns:
    """Assign each window of ``window_size`` bytes within a text to exactly one run.

    Each window selects its anchor from ``num_kgrams`` substrings, and a run holds at most
    ``2 * num_kgrams`` windows. The runs of a text are independent of the surrounding texts.
    """
    batch_runs = [np.zeros((6, 0), np.int64)]
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size - num_kgrams + 1,
        )
        packed = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(packed, 1, num_kgrams, np.minimum)
        run_offsets = find_run_offsets(minimizers)
        pos = (minimizers[run_offsets[:-1]] & _LOW_32_BITS_MASK).astype(np.int64)
        text_idx = np.searchsorted(offsets, batch_start + pos, "right") - 1
        start = np.maximum(batch_start + run_offsets[:-1], offsets[text_idx])
        stop = np.minimum(
            batch_start + run_offsets[1:], offsets[text_idx + 1] - window_size + 1
        )
        runs = np.array(
            [
                text_idx,
                hashes[pos].view(np.int64),
                start,
                batch_start + pos,
                stop,
                batch_start + pos,
            ]
        )
        batch_runs.append(_merge_adjacent_runs(runs[:, start < stop]))

    text_idx, anchor, start, first_pos, stop, last_pos = _merge_adjacent_runs(
        np.hstack(batch_runs)
    )
    num_splits = -((start - stop) // (2 * num_kgrams))
    run_idx = np.arange(len(num_splits)).repeat(num_splits)
    start = start[run_idx] + 2 * num_kgrams * concat_ranges(
        np.zeros_like(num_splits), num_splits
    )
    num_windows = np.minimum(stop[run_idx] - start, 2 * num_kgrams)
    periodic = (first_pos != last_pos)[run_idx]
    return AnchorRuns(
        text_idx[run_idx],
        start - offsets[text_idx[run_idx]],
        num_windows,
        anchor[run_idx],
        periodic,
    )


def _merge_adjacent_runs(runs: np.ndarray) -> np.ndarray:
    """Merge adjacent runs with the same text and anchor. The last two rows describe a run's end."""
    offsets = find_run_offsets(runs[0], runs[1])
    return np.vstack([runs[:4, offsets[:-1]], runs[4:, offsets[1:] - 1]])


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes starting at each position."""
    if width >= 8:
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        word_size = 8
    else:
        words, word_size = data, 1
    return _sliding_reduce(
        _mix_bits(words), word_size, width, lambda a, b: _mix_bits(a + (b << 1))
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 32
    return values


def _sliding_reduce(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``span`` to ``width`` positions by repeated doubling."""
    while span < width:
        shift = min(span, width - span)
        values = combine(values[:-shift], values[shift:])
        span = span + shift
    return values
