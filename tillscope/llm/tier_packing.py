"""Bin-pack a pool of token spans into sequences of several lengths and batch them into training steps."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` tokens from pool item ``source``, starting at offset ``skip``."""

    length: int
    source: int
    skip: int = 0


@dataclass
class Pack:
    """The pieces of one training sequence, in a context window of ``window`` tokens."""

    window: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    @property
    def gap(self) -> int:
        return self.window - self.used

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> list[Pack]:
    """Pack items of the given ``lengths`` into ascending ``tiers``. No item may exceed the last tier.

    Each item is assigned to the shortest tier it fits in. Starting with the longest tier, a tier's
    items are packed without splitting, and the remaining space is filled with items from shorter
    tiers. At most one pack is left partially filled, and it uses the longest window.
    """
    pending = sorted(Piece(length, source) for source, length in enumerate(lengths))
    full_packs, leftovers = [], []
    for window, shorter_window in zip(reversed(tiers), [*reversed(tiers[:-1]), 0]):
        full_packs += _fill_gaps(
            _pack_best_fit(_pop_longer_than(pending, shorter_window), window), pending
        )
        leftovers += _pop_longer_than(pending, shorter_window)
    full_packs += _fill_gaps(_pack_best_fit(sorted(leftovers), tiers[-1]), pending)
    return full_packs + _pack_best_fit(pending, tiers[-1])


def step_groups(
    packs: Sequence[Pack], num_ranks: int, max_window: int
) -> Iterator[tuple[int, int, Pack]]:
    """Assign each pack to a training step and rank, yielding ``(step, rank, pack)``.

    A step uses one window size and gives every rank ``max_window`` tokens. Packs of similar
    attention cost are batched together and assigned to ranks in snake order to avoid stragglers.
    Only the last step of each window size may be incomplete.
    """
    step = 0
    sorted_packs = sorted(packs, key=lambda pack: (-pack.window, -pack.attention_cost))
    for window, group in groupby(sorted_packs, key=lambda pack: pack.window):
        tier_packs = list(group)
        packs_per_step = num_ranks * (max_window // window)
        for start in range(0, len(tier_packs), packs_per_step):
            for position, pack in enumerate(tier_packs[start : start + packs_per_step]):
                round_idx, rank = divmod(position, num_ranks)
                yield step, num_ranks - 1 - rank if round_idx % 2 else rank, pack
            step += 1


def _pop_longer_than(pending: list[Piece], length: int) -> list[Piece]:
    """Remove and return the pieces longer than ``length``. ``pending`` must be sorted ascending."""
    start = bisect_left(pending, (length + 1,))
    removed, pending[start:] = pending[start:], []
    return removed


def _pack_best_fit(pieces: Sequence[Piece], window: int) -> list[Pack]:
    """Run best-fit decreasing bin packing. ``pieces`` must be sorted ascending."""
    packs, gaps = [], []
    for piece in reversed(pieces):
        best_fit_idx = bisect_left(gaps, (piece.length,))
        if best_fit_idx < len(gaps):
            _, pack_idx = gaps.pop(best_fit_idx)
        else:
            pack_idx = len(packs)
            packs.append(Pack(window))
        packs[pack_idx].add(piece)
        insort(gaps, (packs[pack_idx].gap, pack_idx))
    return packs


def _fill_gaps(packs: list[Pack], pending: list[Piece]) -> list[Pack]:
    """Fill ``packs`` from ``pending`` (sorted ascending), leaving unused pieces in ``pending``.

    Each gap is filled with the longest pieces that fit. If none fits, the shortest piece is split.
    When ``pending`` is empty, the pack with the most free space is removed and its pieces requeued.
    """
    packs.sort(key=lambda pack: pack.gap)
    num_filled = 0
    while num_filled < len(packs):
        pack = packs[num_filled]
        if not pack.gap:
            num_filled += 1
        elif not pending:
            pending += sorted(packs.pop().pieces)
        elif num_fitting := bisect_left(pending, (pack.gap + 1,)):
            pack.add(pending.pop(num_fitting - 1))
        else:
            length, source, offset = pending[0]
            pending[0] = Piece(length - pack.gap, source, offset + pack.gap)
            pack.add(Piece(pack.gap, source, offset))
    return packs
