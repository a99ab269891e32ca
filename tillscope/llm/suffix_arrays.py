"""Batched suffix array construction for short texts using Lyndon grouping (Baier, 2016).

Phase one sorts suffixes into groups that share the same longest Lyndon prefix. Groups are processed
in descending order. Each one extends the prefixes of its members' previous smaller suffixes, which
moves those suffixes into new, higher groups. Phase two scans the suffix array in ascending order
and induces each suffix's position from its next smaller suffix. Neither phase is recursive.

Both phases are sequential within a text, so the work is vectorized across texts: each NumPy call
processes one group, or one suffix, of every text.
"""

from __future__ import annotations

import numpy as np

from tillscope.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

_SENTINEL = -1


def suffix_arrays(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text delimited by ``offsets``, as indices into ``content``.

    Internally, each text is surrounded by sentinels that sort before any byte. A suffix is
    identified by its position including sentinels, and a group by its first slot in the result.
    """
    lengths = np.diff(offsets)
    text_ids = np.arange(len(lengths)).repeat(lengths)
    first_byte_keys = text_ids * 256 + content
    order = _stable_argsort(first_byte_keys)
    groups = _SuffixGroups(
        order + text_ids + 1, find_run_offsets(first_byte_keys[order]), len(offsets)
    )
    next_smaller = _group_by_lyndon_prefix(groups, offsets)
    return _sort_within_groups(groups.of_suffix, next_smaller, offsets) - text_ids - 1


class _SuffixGroups:
    """An ordered partition of the suffixes, refined by moving members into new, higher groups.

    A group's member list is written once, in text order, when the group is created. Stale entries
    are filtered out on read. The total number of moves is at most the number of suffixes, so the
    lists fit in a buffer of twice that size.
    """

    def __init__(
        self, suffixes: np.ndarray, offsets: np.ndarray, num_sentinels: int
    ) -> None:
        num_suffixes = len(suffixes)
        self.of_suffix = np.full(num_suffixes + num_sentinels, _SENTINEL, np.int32)
        self.ending_at = np.zeros(num_suffixes + 1, np.int32)
        self._size, self._list_start, self._list_length = np.zeros(
            (3, num_suffixes), np.int32
        )
        self._lists = np.zeros(2 * num_suffixes, np.int32)
        self._listed = 0
        self._create(offsets[:-1], suffixes, offsets)

    def members(self, groups: np.ndarray) -> np.ndarray:
        lengths = self._list_length[groups]
        candidates = self._lists[
            concat_ranges(self._list_start[groups], lengths)
        ].astype(np.intp)
        return candidates[self.of_suffix[candidates] == groups.repeat(lengths)]

    def move_up(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move ascending ``suffixes`` into new groups just above their current one, one per level."""
        key = self.of_suffix[suffixes].astype(np.int64) << 32 | levels
        order = key.argsort(kind="stable")[np.count_nonzero(key < 0) :]
        suffixes, key = suffixes[order], key[order]
        old_offsets = find_run_offsets(key >> 32)
        new_offsets = find_run_offsets(key)
        old_groups = key[old_offsets[:-1]] >> 32
        num_moved = old_offsets[1:] - old_offsets[:-1]
        num_remaining = self._size[old_groups] - num_moved
        self._size[old_groups] = num_remaining
        self.ending_at[(old_groups + num_remaining)[num_remaining > 0]] = old_groups[
            num_remaining > 0
        ]
        self._create(
            concat_ranges(old_groups + num_remaining, num_moved)[new_offsets[:-1]],
            suffixes,
            new_offsets,
        )

    def _create(
        self, groups: np.ndarray, suffixes: np.ndarray, offsets: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.of_suffix[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes] = groups
        self._size[groups] = self._list_length[groups] = sizes
        self._list_start[groups] = self._listed + offsets[:-1]
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(groups: _SuffixGroups, offsets: np.ndarray) -> np.ndarray:
    """Refine ``groups`` in descending order and return each suffix's next smaller suffix.

    Unprocessed suffixes form a doubly linked list in text order. By the time a suffix's group is
    processed, all greater suffixes have been removed, so its pointers give its previous and next
    smaller suffix. Adjacent members repeat the same Lyndon word and share a parent: the predecessor
    of the first member in the run.
    """
    positions = np.arange(len(groups.of_suffix), dtype=np.int32)
    previous_smaller = positions - 1
    next_smaller = positions + 1
    starts, cursors = offsets[:-1], offsets[1:]
    while (is_active := cursors > starts).any():
        starts = starts[is_active]
        cursors = groups.ending_at[cursors[is_active]].astype(np.intp)
        members = groups.members(cursors)
        predecessors = previous_smaller[members]
        run_offsets = np.concatenate(
            [[True], predecessors[1:] != members[:-1], [True]]
        ).nonzero()[0]
        parents = predecessors[run_offsets[:-1]].astype(np.intp)
        successors = next_smaller[members[run_offsets[1:] - 1]]
        next_smaller[parents], previous_smaller[successors] = successors, parents
        groups.move_up(parents, levels=run_offsets[1:] - run_offsets[:-1])
    return next_smaller


def _sort_within_groups(
    group_ids: np.ndarray, next_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sort each group by its members' next smaller suffixes, which follow their common prefix."""
    suffixes = np.flatnonzero(group_ids != _SENTINEL)
    induced_by = next_smaller[suffixes]
    dependents = suffixes[_stable_argsort(induced_by)]
    dependent_groups = group_ids[dependents].astype(np.intp)
    counts = np.bincount(induced_by, minlength=len(group_ids))
    starts = lengths_to_offsets(counts)

    result = np.zeros(len(suffixes), np.int32)
    free_slot = np.arange(len(suffixes), dtype=np.int32)
    cursors, stops = offsets[:-1], offsets[1:]
    current_suffixes = stops + np.arange(1, len(offsets))
    while len(cursors):
        indices = concat_ranges(starts[current_suffixes], counts[current_suffixes])
        target_groups = dependent_groups[indices]
        target_slots = free_slot[target_groups]
        result[target_slots], free_slot[target_groups] = (
            dependents[indices],
            target_slots + 1,
        )
        is_active = cursors < stops
        cursors = cursors[is_active]
        stops = stops[is_active]
        current_suffixes = result[cursors].astype(np.intp)
        cursors += 1
    return result


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 31-bit keys, using a much faster sort of packed key-index values."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF
