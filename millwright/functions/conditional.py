"""Conditional expressions, value lookups and binning."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

from millwright.columns import ColumnLike, as_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def present(*columns: ColumnLike) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet scans."""
    return all_of(as_column(column).isNotNull() for column in columns)


def case_when(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching branch, or ``default`` if none matches."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_values(column: ColumnLike, mapping: Mapping) -> Column:
    """Look up values in a small dictionary, returning null for missing keys. Use a join for large mappings."""
    if not mapping:
        return lit(None)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, as_column(column))


def category_index(column: ColumnLike, levels: Sequence) -> Column:
    """Return a value's zero-based index in ``levels``, for use in sorting, comparisons or min/max."""
    return map_values(column, {level: index for index, level in enumerate(levels)})


def bin_fixed(
    column: ColumnLike,
    edges: Sequence[float],
    labels: Sequence | None = None,
    right: bool = True,
) -> Column:
    """Return a value's bin label or index, or null if out of range. ``right`` selects which edge is inclusive."""
    value = as_column(column)
    in_bin = [
        (value > lo) & (value <= hi) if right else (value >= lo) & (value < hi)
        for lo, hi in pairwise(edges)
    ]
    return case_when(
        zip(in_bin, range(len(in_bin)) if labels is None else labels, strict=True)
    )
