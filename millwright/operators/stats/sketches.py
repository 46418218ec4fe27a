"""Quantile sketches with a relative error guarantee. Merging is exact and order-independent."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millwright.operators.folds import Fold

# Exceeds abs(log(x)) for any positive finite double.
_LOG_RANGE = 750


class LogBins(NamedTuple):
    """Logarithmic bins whose centers are within relative ``error`` of all their values (Masson, Rim and Lee, 2019).

    Bin indices preserve the order and sign of the values; bin 0 contains only zero.
    """

    error: float

    @property
    def width(self) -> float:
        return 2 * math.atanh(self.error)

    def of(self, values: np.ndarray) -> np.ndarray:
        logs = np.log(np.abs(values), out=np.zeros(len(values)), where=values != 0)
        return (np.sign(values) * np.ceil((logs + _LOG_RANGE) / self.width)).astype(
            np.int64
        )

    def middles(self, bins: np.ndarray) -> np.ndarray:
        logs = np.abs(bins) * self.width - _LOG_RANGE + math.log1p(-self.error)
        return np.sign(bins) * np.exp(np.minimum(logs, math.log(np.finfo(float).max)))


def add_histograms(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two histograms, each given as a tuple of sorted bins and their counts."""
    bins = np.union1d(a[0], b[0])
    counts = np.zeros(len(bins), np.int64)
    for input_bins, input_counts in (a, b):
        counts[np.searchsorted(bins, input_bins)] += input_counts
    return bins, counts


def duration_curve_aggregator(
    column: str, percents: Sequence[int] = range(0, 101, 5), error: float = 0.005
) -> Fold:
    """Build a ``Fold`` that estimates a column's duration curve within relative ``error``.

    Each output row gives the ``level`` that ``pct`` percent of the ``n`` finite values equal or exceed. The aggregation
    state is a histogram with about 230 bins per order of magnitude spanned by the values, at the default error.
    """
    log_bins = LogBins(error)

    def build_histogram(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = batch[column].to_numpy(zero_copy_only=False).astype(float)
        return np.unique(log_bins.of(values[np.isfinite(values)]), return_counts=True)

    def finalize(
        histogram: tuple[np.ndarray, np.ndarray],
    ) -> Iterator[tuple[int, int, float]]:
        bins, counts = (array[::-1] for array in histogram)
        if n := int(counts.sum()):
            indices = np.searchsorted(
                np.cumsum(counts), [-(-pct * n // 100) for pct in percents]
            )
            yield from (
                (pct, n, level)
                for pct, level in zip(
                    percents, log_bins.middles(bins[indices]).tolist()
                )
            )

    return Fold(
        build_histogram, add_histograms, finalize, "pct int, n long, level double"
    )
