"""String expressions. Patterns are Java regular expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    upper,
    when,
)

from millwright.columns import ColumnLike, as_column


def strip(column: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(column, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def str_slice(column: ColumnLike, start: int = 0, stop: int | None = None) -> Column:
    """Return the substring from ``start`` to ``stop`` using Python slice semantics."""
    text = as_column(column)

    def resolve_index(index: int) -> Column:
        return lit(index) if index >= 0 else greatest(length(text) + index, lit(0))

    end = length(text) if stop is None else resolve_index(stop)
    return text.substr(resolve_index(start) + 1, end - resolve_index(start))


_STRING_OPS = {
    "lower": lower,
    "upper": upper,
    "title": initcap,
    "strip": strip,
    "length": length,
    "slice": str_slice,
    "concat": concat,
}


def str_basic(column: ColumnLike, op: str, *args) -> Column:
    """Apply a string operation by name: lower, upper, title, strip, length, slice or concat."""
    return _STRING_OPS[op](column, *args)


def str_split(column: ColumnLike, separator: str, names: Sequence[str]) -> list[Column]:
    """Split on a literal separator into named columns. The last column holds the remainder; missing parts are null."""
    parts = split(column, rf"\Q{separator}\E", len(names))
    return [get(parts, i).alias(name) for i, name in enumerate(names)]


def str_replace_count(column: ColumnLike, pattern: str, replacement: str) -> Column:
    """Replace all matches and return a struct of the resulting ``text`` and the number of ``matches``."""
    return struct(
        regexp_replace(column, pattern, replacement).alias("text"),
        regexp_count(column, lit(pattern)).alias("matches"),
    )


def zero_pad(column: ColumnLike, width: int) -> Column:
    """Cast to string and left-pad with zeros to ``width`` characters. Longer values are not truncated."""
    text = as_column(column).cast("string")
    return when(length(text) >= width, text).otherwise(lpad(text, width, "0"))


def regex_group(column: ColumnLike, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match."""
    return get(regexp_extract_all(column, lit(pattern), group), 0)


def regex_extract(
    column: ColumnLike, pattern: str, group_names: Sequence[str]
) -> list[Column]:
    """Extract the capture groups of the first match as named columns, which are null if there is no match."""
    return [
        regex_group(column, pattern, index).alias(name)
        for index, name in enumerate(group_names, start=1)
    ]


def split_lines(column: ColumnLike) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(replace(column, lit("\r\n"), lit("\n")), "\n")


def file_stem(column: ColumnLike) -> Column:
    """Remove the last extension from a file name."""
    return regexp_replace(column, r"\.[^.]*\z", "")
