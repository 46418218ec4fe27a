"""Robust statistics over a single group's values, for use with ``aggregate_custom``."""

import numpy as np
from numpy.typing import ArrayLike

_MAX_MATERIALIZED_CELLS = 2048


class _PairwiseMeans:
    """Pairwise means of sorted values, represented as an implicit upper triangular matrix with ascending rows.

    Row ``i`` starts at column ``i``. Each cell is weighted by its number of pairs, derived from its two values' counts.
    """

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        self.halves = values / 2
        self.rows = np.arange(len(values))
        self.counts = counts if counts.sum() < 1 << 31 else counts.astype(object)
        self.before = np.append(0, np.cumsum(self.counts))
        self.mirrored = self.counts * (self.counts - 1) // 2

    def select(self, rank: int) -> float:
        """Return the mean at the 0-based ``rank`` by partitioning every row around random pivots (Monahan, 1984)."""
        low = self.rows
        high = np.full(len(self.rows), len(self.rows))
        rng = None
        while (cumulative_candidates := np.cumsum(high - low))[
            -1
        ] > _MAX_MATERIALIZED_CELLS:
            rng = rng or np.random.default_rng(0)
            row = np.searchsorted(
                cumulative_candidates, rng.integers(cumulative_candidates[-1]), "right"
            )
            pivot = self.halves[row] + self.halves[rng.integers(low[row], high[row])]
            if rank < self._pairs_before(
                pivot_starts := self._first_failing(np.less, pivot, low, high)
            ):
                high = pivot_starts
            elif rank >= self._pairs_before(
                pivot_ends := self._first_failing(
                    np.less_equal, pivot, pivot_starts, high
                )
            ):
                low = pivot_ends
            else:
                return pivot
        rows = np.repeat(self.rows, high - low)
        columns = np.arange(len(rows)) + (high - cumulative_candidates)[rows]
        means = self.halves[rows] + self.halves[columns]
        pair_counts = self.counts[rows] * self.counts[columns] - self.mirrored[rows] * (
            rows == columns
        )
        order = np.argsort(means)
        return means[
            order[
                np.searchsorted(
                    np.cumsum(pair_counts[order]),
                    rank - self._pairs_before(low),
                    "right",
                )
            ]
        ]

    def _pairs_before(self, stops: np.ndarray) -> int:
        return (
            self.counts * (self.before[stops] - self.before[:-1])
            - self.mirrored * (stops > self.rows)
        ).sum()

    def _first_failing(
        self, compare: np.ufunc, pivot: float, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each row's first candidate column that fails the pivot comparison, using vectorized binary search."""
        low = low.copy()
        high = high.copy()
        rows = self.rows
        while len(rows := rows[low[rows] < high[rows]]):
            mid = (low[rows] + high[rows]) // 2
            passes = compare(self.halves[rows] + self.halves[mid], pivot)
            low[rows[passes]], high[rows[~passes]] = mid[passes] + 1, mid[~passes]
        return low


def hodges_lehmann(values: ArrayLike, counts: ArrayLike = 1) -> float:
    """Compute the exact median of all pairwise means, including self-pairs, in linear memory.

    ``counts`` gives the frequency of each value. NaN values are ignored; returns NaN if no values remain.
    """
    values, counts = np.broadcast_arrays(
        np.asarray(values, float), np.asarray(counts, np.int64)
    )
    order = np.argsort(values)[: np.count_nonzero(~np.isnan(values))]
    if not (n := int(counts[order].sum())):
        return np.nan
    means = _PairwiseMeans(values[order], counts[order])
    pair_count = n * (n + 1) // 2
    median_ranks = {(pair_count - 1) // 2, pair_count // 2}
    return float(sum(means.select(rank) / len(median_ranks) for rank in median_ranks))
