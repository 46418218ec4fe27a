"""Array, map and JSON expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    concat,
    create_map,
    explode,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    map_concat,
    map_filter,
    sequence,
    size,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from millwright.columns import ColumnLike, as_column


def bind(value: ColumnLike, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark skips subexpression elimination inside lambdas, so an unbound value is recomputed for every element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters and joins do not recompute it.

    Spark inlines a plain expression into every predicate that references it, but does not inline through a generator.
    """
    return explode(F.array(value))


def array_cumsum(values: ColumnLike) -> Column:
    """Compute an array's cumulative sum in O(log n) passes. Appending one element at a time would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - offset)))

    def prefix_sum(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return bind(values, prefix_sum)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON literal, which is much faster than ``lit`` for large arrays."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_access(column: ColumnLike, index_or_field: int | str) -> Column:
    """Get an element by index (negative counts from the end, null if out of range), or a field from every element."""
    if isinstance(index_or_field, str):
        return as_column(column).getField(index_or_field)
    return try_element_at(
        column, lit(index_or_field + 1 if index_or_field >= 0 else index_or_field)
    )


def map_access(column: ColumnLike, key: object, value: Column | None = None) -> Column:
    """Look up a map key or, if ``value`` is given, return the map with that key added or replaced."""
    if value is None:
        return try_element_at(column, lit(key))
    return map_concat(
        map_filter(column, lambda k, _: k != lit(key)), create_map(lit(key), value)
    )


def json_path(column: ColumnLike, path: str, dtype: str = "string") -> Column:
    """Extract the typed value at a JSON path such as ``$.user.name``, or its array length if ``dtype="size"``."""
    document = try_parse_json(column)
    if dtype == "size":
        return array_size(try_variant_get(document, path, "array<variant>"))
    return try_variant_get(document, path, dtype)


def parse_json_object(column: ColumnLike, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields``. Malformed JSON returns null, never a partial result.

    In a well-formed document, a field with a type mismatch is null and the other fields are preserved.
    """
    # Spark stops parsing after the first value. Append a sentinel field, which is only reached without trailing content.
    wrapped_json = concat(
        lit('{"document": '), as_column(column), lit(', "marker": true}')
    )
    schema = f"document struct<{fields}>, marker boolean, suspect string"
    options = {"columnNameOfCorruptRecord": "suspect", "allowSingleQuotes": "false"}

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["suspect"].isNull() | json_object_keys(wrapped_json).isNotNull()
        )
        return when(parsed["marker"] & is_valid, parsed["document"])

    return bind(from_json(wrapped_json, schema, options), unwrap_if_valid)
