"""A pivot-permutation index for cosine similarity (Tellez, Chavez and Navarro, 2011).

Similar vectors rank a fixed set of pivots in a similar order. Each vector's signature is its
ordered list of nearest pivots, and the vector is added to the posting lists of the first few.
Cosine similarity is computed only for candidate pairs, which share a list and enough pivots.

Candidates must also share two of their leading pivots, so a posting list can be partitioned into
sublists by secondary pivot without losing any candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Ball id for a vector that is not within half the threshold angle of any pivot.
NO_BALL = -1

# Secondary pivot id for a posting list that is not partitioned into sublists.
WHOLE_LIST = -1

_COSINES_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class PivotIndex:
    """An index for finding vector pairs with a cosine similarity of at least ``threshold``.

    A vector's signature holds its ``nearest`` pivots, and it is indexed under the first ``lists``.
    Candidates share at least ``min_shared`` signature pivots and two ``leading`` pivots. More lists
    increase both recall and cost. Pivots come from a sample of at most ``max_pivots`` vectors. Each
    task compares two blocks of ``block_size`` vectors; the block size does not affect results.
    """

    threshold: float = 0.95
    nearest: int = 16
    lists: int = 5
    min_shared: int = 4
    max_pivots: int = 16_384
    block_size: int = 16_384

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        if not (1 <= self.lists <= self.nearest and self.min_shared <= self.nearest):
            raise ValueError("lists and shared pivots must be among the nearest pivots")

    @property
    def leading(self) -> int:
        """The number of a vector's nearest pivots that are used as sublist keys."""
        return min(2 * self.lists, self.nearest)

    def sample_size(self, num_vectors: int) -> int:
        """Return a pivot count that roughly balances the signature and comparison costs."""
        return min(8 * math.isqrt(num_vectors), self.max_pivots)

    def choose_pivots(self, sample: pa.ChunkedArray) -> np.ndarray:
        """Select unit-length pivots by leader clustering, in the sample's most common dimension.

        A vector within twice the threshold angle of an earlier leader joins its cluster. Otherwise
        a large group of near-duplicates would get many pivots and rank them in random order.
        """
        if len(sample) == 0:
            return np.ones((1, 1))
        vectors = to_unit_vectors(
            sample, pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
        )
        leaders = np.zeros_like(vectors)
        cluster_sums = np.zeros_like(vectors)
        num_clusters = 0
        for vector in vectors:
            cosines = leaders[:num_clusters] @ vector
            if num_clusters and cosines.max() >= 2 * self.threshold**2 - 1:
                cluster_sums[cosines.argmax()] += vector
            else:
                leaders[num_clusters] = cluster_sums[num_clusters] = vector
                num_clusters += 1
        return _normalise_rows(cluster_sums[:num_clusters])

    def describe(
        self, vectors: pa.Array, pivots: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each vector's signature and the pivot whose ball contains it, or ``NO_BALL``.

        A ball's radius is half the threshold angle, so every pair within it meets the threshold.
        """
        k = min(self.nearest, len(pivots))
        ball_threshold = math.sqrt((1 + self.threshold) / 2) + 1e-9
        batch_size = max(_COSINES_PER_BATCH // max(pivots.shape), 1)
        rankings, ball_ids = [], []
        for start in range(0, len(vectors), batch_size):
            cosines = (
                to_unit_vectors(vectors.slice(start, batch_size), pivots.shape[1])
                @ pivots.T
            )
            top_k = np.argpartition(cosines, -k, axis=1)[:, -k:]
            cosines = np.take_along_axis(cosines, top_k, axis=1)
            rankings.append(
                np.take_along_axis(top_k, np.lexsort((top_k, -cosines)), axis=1)
            )
            ball_ids.append(
                np.where(
                    cosines.max(axis=1) >= ball_threshold, rankings[-1][:, 0], NO_BALL
                )
            )
        has_same_dim = pc.list_value_length(vectors).to_numpy() == pivots.shape[1]
        signatures = pa.FixedSizeListArray.from_arrays(
            np.concatenate(rankings).ravel(), k
        )
        return signatures, np.where(has_same_dim, np.concatenate(ball_ids), NO_BALL)

    def linked(
        self, left: pa.Table, right: pa.Table, pivot: int, secondary_pivot: int
    ) -> np.ndarray:
        """Return a boolean matrix of verified matches between two blocks of ``pivot``'s list.

        ``secondary_pivot`` identifies the sublist, or is ``WHOLE_LIST``. Pairs that share an
        earlier list or sublist, or lie in the same ball, are handled there and excluded here.
        """
        left_pivots = _to_matrix(left["pivots"])
        right_pivots = _to_matrix(right["pivots"])
        is_candidate = _count_shared_pivots(left_pivots, right_pivots) >= min(
            self.min_shared, left_pivots.shape[1]
        )
        earlier_pivots = np.where(
            left_pivots[:, : self.lists] < pivot, left_pivots[:, : self.lists], -1
        )
        is_candidate &= (
            _count_shared_pivots(earlier_pivots, right_pivots[:, : self.lists]) == 0
        )
        left_pivots = left_pivots[:, : self.leading]
        right_pivots = right_pivots[:, : self.leading]
        if secondary_pivot == WHOLE_LIST:
            is_candidate &= _count_shared_pivots(left_pivots, right_pivots) >= min(
                2, left_pivots.shape[1]
            )
        else:
            earlier_pivots = np.where(
                (left_pivots < secondary_pivot) & (left_pivots != pivot),
                left_pivots,
                -1,
            )
            is_candidate &= _count_shared_pivots(earlier_pivots, right_pivots) == 0
        ball_ids = left["ball"].to_numpy()[:, None]
        is_candidate &= (ball_ids == NO_BALL) | (ball_ids != right["ball"].to_numpy())

        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if len(rows):
            left_vectors = _normalise_rows(_to_matrix(left["vector"].take(rows)))
            right_vectors = _normalise_rows(_to_matrix(right["vector"].take(columns)))
            is_candidate[np.ix_(rows, columns)] &= (
                left_vectors @ right_vectors.T >= self.threshold
            )
        return is_candidate


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` and return them as L2-normalised float64 rows."""
    resized = pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
    return _normalise_rows(
        pc.list_flatten(resized).fill_null(0).to_numpy().reshape(-1, dim)
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    max_abs = np.abs(rows, dtype=np.float64).max(axis=1, keepdims=True)
    scaled = rows / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of rows, using an inverted index of ``right``."""
    pivots = np.union1d(left, right)
    inverted_index = np.zeros(
        (len(pivots), len(right)), np.min_scalar_type(left.shape[1])
    )
    inverted_index[np.searchsorted(pivots, right), np.arange(len(right))[:, None]] = 1
    return sum(inverted_index[indices] for indices in np.searchsorted(pivots, left).T)
