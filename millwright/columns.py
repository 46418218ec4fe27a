"""Types and helpers for column, grouping key and sort order arguments."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str
Names = str | Sequence[str]


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(column) if isinstance(column, str) else column


def as_list(items) -> list:
    """Normalize ``None``, a single item or an iterable to a list."""
    if items is None:
        return []
    return [items] if isinstance(items, (str, Column, SortKey)) else list(items)


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction. Nulls sort last in either direction unless ``nulls_first`` is set."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        direction = "desc" if self.descending else "asc"
        return getattr(
            col(self.name),
            f"{direction}_nulls_{'first' if self.nulls_first else 'last'}",
        )()

    def reversed(self) -> "SortKey":
        return SortKey(self.name, not self.descending, not self.nulls_first)


Order = str | SortKey | Sequence[str | SortKey]


def desc(name: str) -> SortKey:
    """Return a descending sort key with nulls last. A plain column name sorts ascending with nulls last."""
    return SortKey(name, descending=True)


def sort_keys(order_by: Order) -> list[SortKey]:
    """Normalize a sort order to a list of ``SortKey`` objects."""
    return [SortKey(key) if isinstance(key, str) else key for key in as_list(order_by)]


def sort_columns(order_by: Order) -> list[Column]:
    """Convert a sort order to column expressions for ``orderBy``."""
    return [key.column() for key in sort_keys(order_by)]


def reverse_sort_order(order_by: Order) -> list[SortKey]:
    """Reverse the direction and null ordering of every sort key."""
    return [key.reversed() for key in sort_keys(order_by)]
