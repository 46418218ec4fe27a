"""Numeric parsing, element-wise math and order-independent sums."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    bround,
    coalesce,
    exp,
    get,
    hypot,
    lit,
    log,
    log1p,
    nanvl,
    rint,
    signum,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from millwright.columns import ColumnLike, as_column

UNSIGNED_DECIMAL = r"(?:\d+\.?\d*|\.\d+)"


def parse_integer(column: ColumnLike, dtype: str = "bigint") -> Column:
    """Parse a string as an integer. Returns null if it is invalid or overflows ``dtype``."""
    text = as_column(column)
    return when(text.rlike(r"\A *[+-]?\d+ *\z"), text.try_cast(dtype))


def parse_decimal(column: ColumnLike) -> Column:
    """Parse a decimal string as a double. Unlike a cast, returns null for values such as ``NaN`` and ``1d``."""
    text = as_column(column)
    return when(
        text.rlike(rf"\A *[+-]?{UNSIGNED_DECIMAL}(?:[eE][+-]?\d+)? *\z"),
        text.try_cast("double"),
    )


def parse_number(column: ColumnLike, kind: str) -> Column:
    """Parse a ``currency`` ($1,030.06), ``percent`` (12%), ``ratio`` (3/4) or the midpoint of a ``range`` (10-20)."""

    def parse_part(separator: str, index: int) -> Column:
        return parse_decimal(get(split(column, separator, 2), index))

    if kind == "currency":
        return parse_decimal(translate(column, "$,", ""))
    if kind == "percent":
        return parse_decimal(translate(column, "%", "")) / 100
    if kind == "ratio":
        return try_divide(parse_part("/", 0), parse_part("/", 1))
    if kind == "range":
        return (parse_part("-", 0) + parse_part("-", 1)) / 2
    raise ValueError(f"Unknown kind of number: {kind}")


def clip(column: ColumnLike, low: float | Column, high: float | Column) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def polar(x: ColumnLike, y: ColumnLike) -> Column:
    """Convert Cartesian coordinates to a struct of ``radius`` and ``angle``."""
    return struct(hypot(x, y).alias("radius"), atan2(y, x).alias("angle"))


_MATH_OPS = {
    "abs": F.abs,
    "round": bround,
    "log": log,
    "log1p": log1p,
    "exp": exp,
    "sqrt": sqrt,
    "sign": signum,
    "clip": clip,
    "polar": polar,
}


def math(column: ColumnLike, op: str, *args) -> Column:
    """Apply an operation by name: abs, round (half to even), log, log1p, exp, sqrt, sign, clip or polar."""
    return _MATH_OPS[op](column, *args)


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, terms)


def linear_combination(
    columns: Iterable[ColumnLike], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Compute ``intercept + sum(weight * column)``. Zero-weight columns are skipped, so their nulls do not propagate."""
    terms = [
        as_column(column) * float(weight)
        for column, weight in zip(columns, weights, strict=True)
        if weight
    ]
    return sum_columns([lit(float(intercept)), *terms])


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(column: ColumnLike, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress floating-point noise."""
    value = as_column(column)
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def exact_sum(column: ColumnLike) -> Column:
    """Compute an aggregate sum to 12 decimal places that is independent of row order.

    Use it when the total is ranked, compared for equality or used to fit a model. Units, millionths and the remainder
    are summed separately as integer-valued doubles, which is exact up to 2^53 and much faster than a decimal sum.
    """
    value = as_column(column)
    millionths = nanvl(value - rint(value), lit(0.0)) * 1e6
    remainder = (millionths - rint(millionths)) * 1e6
    return (
        F.sum(rint(value))
        + (F.sum(rint(millionths)) + F.sum(rint(remainder)) / 1e6) / 1e6
    )
