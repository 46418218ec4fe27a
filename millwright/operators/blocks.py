"""Skew-tolerant window computations over groups of any size.

A window processes each group in a single task, which fails when one meter or one model holds a third of the table.
``Blocks`` range-partitions large groups into blocks by sort order, evaluates the window within each block, and
combines the blocks into an exact result:

* running aggregates are merged with the totals of the preceding blocks;
* sliding frames use a few overlap rows copied from neighboring blocks.

Block boundaries are sampled, but they only affect load balancing: any boundaries give the same result. They are
literals in the query plan, so a retried task assigns every row to the same block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    translate,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from millwright.columns import (
    ColumnLike,
    Names,
    Order,
    SortKey,
    as_column,
    as_list,
    reverse_sort_order,
    sort_columns,
    sort_keys,
)
from millwright.functions.conditional import present
from millwright.functions.dates import epoch_micros
from millwright.functions.nested import array_literal, evaluate_once
from millwright.operators.lookup import join_group_stats
from millwright.runtime import get_tuning_setting, task_count

MAX_BLOCKS = 16_384
_BLOCKS_PER_TASK = 4
# The relative error in block size is 1 / sqrt(samples per block). At MAX_BLOCKS, each block gets 16 samples.
_SAMPLES_PER_BLOCK = 256
_MAX_SAMPLES = 16 * MAX_BLOCKS
_GROUP = "_cut_group"
_BLOCK = "_block"
_IS_OVERLAP = "_borrowed"

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGES = {"sum": lambda a, b: coalesce(a + b, a, b), "min": least, "max": greatest}


class WindowFrame(Enum):
    """The rows of a group that a running aggregate covers. Every frame includes the current row."""

    SO_FAR = "so far"
    ONWARD = "onward"
    GROUP = "group"


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``sum``, ``min`` or ``max`` that ignores nulls."""

    function: str
    value: ColumnLike
    reach: WindowFrame = WindowFrame.SO_FAR


@dataclass(frozen=True)
class SlidingExpression:
    """An ordered window expression that reads at most ``before`` preceding and ``after`` following rows."""

    build: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0


def position() -> RunningAggregate:
    """Return an aggregate for the one-based row number within each group."""
    return RunningAggregate("sum", lit(1))


def group_size() -> RunningAggregate:
    """Return an aggregate for the number of rows in each group."""
    return RunningAggregate("sum", lit(1), WindowFrame.GROUP)


@dataclass(frozen=True)
class Blocks:
    """A DataFrame whose large groups are split into blocks for window computations."""

    rows: DataFrame
    by: list[str]
    order: list[SortKey]
    is_cut: bool

    @classmethod
    def of(cls, df: DataFrame, by: Names, order_by: Order) -> "Blocks":
        """Estimate group sizes and split the groups that are too large for one task.

        ``order_by`` must consist of scalar columns and have no ties within a group. The input is read more than once,
        so call ``checkpoint_to_parquet`` first if it is expensive to compute or nondeterministic.
        """
        keys = as_list(by)
        order = sort_keys(order_by)
        range_key = _place(df, keys, order)
        boundaries = _sample_block_boundaries(df.select(range_key.alias("place")))
        return cls(
            _with_block_number(df, range_key, boundaries) if boundaries else df,
            keys,
            order,
            bool(boundaries),
        )

    def add(self, **columns: RunningAggregate | SlidingExpression) -> "Blocks":
        """Add window columns that share a single shuffle. Later calls can reference them."""
        running = {
            name: spec
            for name, spec in columns.items()
            if isinstance(spec, RunningAggregate)
        }
        sliding = {
            name: spec
            for name, spec in columns.items()
            if isinstance(spec, SlidingExpression)
        }
        df = self.rows.withColumns(
            {f"_own_{name}": as_column(spec.value) for name, spec in running.items()}
        )
        exprs = {
            name: spec.build(self._window(self.order)) for name, spec in sliding.items()
        }
        for name, spec in running.items():
            block_agg = _AGGREGATES[spec.function](f"_own_{name}").over(
                self._frame(spec.reach)
            )
            exprs[name] = (
                _MERGES[spec.function](block_agg, col(f"_carry_{name}"))
                if self.is_cut
                else block_agg
            )
        if self.is_cut and running:
            # Safe to broadcast: one row per block of a split group, so at most twice the number of boundaries.
            df = join_group_stats(
                df, broadcast(self._carries(df, running)), [*self.by, _BLOCK]
            )
        df = df.withColumn(_IS_OVERLAP, lit(False))
        if self.is_cut and sliding:
            max_preceding = max(spec.before for spec in sliding.values())
            max_following = max(spec.after for spec in sliding.values())
            for num_rows, direction in ((max_preceding, 1), (max_following, -1)):
                if num_rows:
                    df = df.unionByName(
                        self._lent_rows(num_rows, direction), allowMissingColumns=True
                    )
        temp_cols = [
            f"_{prefix}_{name}" for name in running for prefix in ("own", "carry")
        ]
        result_df = df.withColumns({name: exprs[name] for name in columns})
        return replace(
            self, rows=result_df.filter(~col(_IS_OVERLAP)).drop(_IS_OVERLAP, *temp_cols)
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame with all added columns and without the internal block columns."""
        return self.rows.drop(_GROUP, _BLOCK)

    def _window(self, order: list[SortKey]) -> WindowSpec:
        return Window.partitionBy(*self.by, *([_BLOCK] if self.is_cut else [])).orderBy(
            *sort_columns(order)
        )

    def _frame(self, frame: WindowFrame) -> WindowSpec:
        window = self._window(
            reverse_sort_order(self.order)
            if frame is WindowFrame.ONWARD
            else self.order
        )
        end = (
            Window.unboundedFollowing
            if frame is WindowFrame.GROUP
            else Window.currentRow
        )
        return window.rowsBetween(Window.unboundedPreceding, end)

    def _carries(
        self, rows: DataFrame, running: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each block of a split group, compute what the other blocks contribute to its running aggregates."""
        totals_df = (
            rows.filter(present(_GROUP))
            .groupBy(_GROUP, *self.by, _BLOCK)
            .agg(
                *[
                    _AGGREGATES[spec.function](f"_own_{name}").alias(f"_own_{name}")
                    for name, spec in running.items()
                ]
            )
        )
        group_window = Window.partitionBy(_GROUP, *self.by)
        preceding = group_window.orderBy(_BLOCK).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following = group_window.orderBy(desc(_BLOCK)).rowsBetween(
            Window.unboundedPreceding, -1
        )

        def build_carry(name: str, spec: RunningAggregate) -> Column:
            total = _AGGREGATES[spec.function](f"_own_{name}")
            if spec.reach is WindowFrame.GROUP:
                return _MERGES[spec.function](
                    total.over(preceding), total.over(following)
                )
            return total.over(
                preceding if spec.reach is WindowFrame.SO_FAR else following
            )

        return totals_df.select(
            *self.by,
            _BLOCK,
            *[build_carry(n, s).alias(f"_carry_{n}") for n, s in running.items()],
        )

    def _lent_rows(self, num_rows: int, direction: int) -> DataFrame:
        """Replicate the first or last ``num_rows`` rows of each block to every block whose frames may include them."""
        edge_rank = row_number().over(
            self._window(
                reverse_sort_order(self.order) if direction > 0 else self.order
            )
        )
        return (
            self.rows.filter(present(_GROUP))
            .withColumn("_from_edge", edge_rank)
            .filter(col("_from_edge") <= num_rows)
            .withColumn(
                "_hops", explode(sequence(lit(1), num_rows + 1 - col("_from_edge")))
            )
            .withColumns(
                {_BLOCK: col(_BLOCK) + direction * col("_hops"), _IS_OVERLAP: lit(True)}
            )
            .drop("_from_edge", "_hops")
        )


def _ascending_sort_key(value: Column, dtype: DataType, descending: bool) -> Column:
    """Encode a value as a key that ascends in the requested sort order and round-trips through a string cast."""
    if isinstance(dtype, TimestampType):
        value = unix_micros(value)
    if not descending:
        return value
    if isinstance(dtype, StringType):
        return concat(
            translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210"), lit("Z")
        )
    if isinstance(dtype, (DateType, TimestampNTZType)):
        return -epoch_micros(value)
    return (
        -value if isinstance(dtype, FractionalType) else bitwise_not(value.cast("long"))
    )


def _place(df: DataFrame, by: list[str], order: list[SortKey]) -> Column:
    """Build the range partitioning key: a struct of the ``group`` hash and the sort keys that sorts in row order."""
    fields = [
        xxhash64(
            lit(0), *[part for key in by for part in (col(key), isnull(key))]
        ).alias("group")
    ]
    for i, key in enumerate(order):
        value = col(key.name)
        dtype = df.schema[key.name].dataType
        tier = when(value.isNull(), -2 if key.nulls_first else 2)
        if key.descending and isinstance(dtype, FractionalType):
            tier = tier.when(isnan(value), -1)
        fields += [
            tier.otherwise(0).alias(f"tier_{i}"),
            _ascending_sort_key(value, dtype, key.descending).alias(f"key_{i}"),
        ]
    return struct(*fields)


def _sample_block_boundaries(keys_df: DataFrame) -> list[dict[str, str]]:
    """Sample the range keys and return the sorted block upper bounds as strings.

    The sample size is bounded regardless of the input size.
    """
    spark = keys_df.sparkSession
    row_count = keys_df.count()
    max_blocks = min(_BLOCKS_PER_TASK * task_count(spark), MAX_BLOCKS)
    rows_per_block = max(
        get_tuning_setting(spark, "minBlockRows", 32_768),
        math.ceil(row_count / max_blocks),
    )
    if row_count <= rows_per_block:
        return []
    step = min(_SAMPLES_PER_BLOCK, _MAX_SAMPLES // max_blocks, rows_per_block)
    field_names = keys_df.schema["place"].dataType.names
    sample_df = (
        keys_df.sample(fraction=step / rows_per_block, seed=0)
        .orderBy("place")
        .limit(2 * step * max_blocks)
    )
    sample = sample_df.select(
        *[col("place")[name].cast("string") for name in field_names]
    ).collect()
    bounds = [
        tuple(row)
        for _, rows in groupby(sample, lambda row: row[0])
        for row in list(rows)[step - 1 : -1 : step]
    ]
    return [dict(zip(field_names, bound)) for bound in dict.fromkeys(bounds)]


def _with_block_number(
    df: DataFrame, range_key: Column, boundaries: list[dict[str, str]]
) -> DataFrame:
    """Tag the rows of split groups with their group hash and a block number, found by binary search of the boundaries.

    Each step is a projection that resolves one bit of the block number. Unlike a higher-order function, this supports
    code generation.
    """
    key_type = df.select(range_key).schema[0].dataType.toNullable()
    string_fields = ", ".join(f"{name}: string" for name in key_type.names)
    split_groups = ", ".join(
        sorted({f"{boundary['group']}L" for boundary in boundaries})
    )
    initial_cols = {
        _GROUP: expr(f"IF(_place.group IN ({split_groups}), _place.group, NULL)"),
        _BLOCK: lit(0),
    }
    keyed_df = df.withColumn("_place", range_key.cast(key_type)).withColumns(
        initial_cols
    )
    block = col(_BLOCK)
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        pivots = array_literal(
            boundaries[step - 1 :: 2 * step], f"struct<{string_fields}>"
        ).cast(ArrayType(key_type))
        is_after_pivot = present(_GROUP) & (col("_place") > get(pivots, block))
        keyed_df = keyed_df.withColumn(
            _BLOCK, 2 * block + when(is_after_pivot, 1).otherwise(0)
        )
    # Stop the optimizer from inlining every step, which grows exponentially when it traces the block as a join key.
    return keyed_df.withColumn(_BLOCK, evaluate_once(block)).drop("_place")
