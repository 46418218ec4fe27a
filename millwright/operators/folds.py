"""Tree aggregation with arbitrary state and a user-defined merge function, for groups of any size."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.columns import Names, as_list
from millwright.runtime import task_count

_STATE_BATCH_SIZE = 256
_RESULT_BATCH_SIZE = 8192

KeyedIterator = Iterator[tuple[tuple, Any]]


class Fold(NamedTuple):
    """A user-defined aggregation.

    ``summarize`` builds a partial state from a batch of a group's rows, ``combine`` merges two states, and ``finish``
    converts the final state to rows matching ``schema``.

    A state can be any picklable object and should stay small. Partial states are built and merged in arbitrary order,
    so ``combine`` must be associative and commutative.
    """

    summarize: Callable[[pa.RecordBatch], Any]
    combine: Callable[[Any, Any], Any]
    finish: Callable[[Any], Iterable[tuple]]
    schema: str


def _iter_key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> KeyedIterator:
    """Yield ``(key, rows)`` for each run of consecutive equal keys within a batch."""
    for batch in filter(len, batches):
        codes = [
            batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
        run_starts = np.append(
            0, np.flatnonzero(np.any([np.diff(code) for code in codes], axis=0)) + 1
        )
        key_values = [batch[key].take(run_starts).to_pylist() for key in keys]
        for (start, stop), *key in zip(
            pairwise([*run_starts, len(batch)]), *key_values
        ):
            yield tuple(key), batch[start:stop]


def _deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> KeyedIterator:
    for batch in batches:
        for *key, pickled_state in zip(*batch.to_pydict().values()):
            yield tuple(key), pickle.loads(pickled_state)


def _level(
    rows: DataFrame,
    keys: list[str],
    get_states: Callable[[Iterable], KeyedIterator],
    fold: Fold,
    batch_size: int,
) -> DataFrame:
    """Run one level of the aggregation tree: merge each key's states within a partition, then apply ``fold.finish``."""
    schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(fold.schema)]
    ).toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(get_states(batches), itemgetter(0))
        merged_states = (
            (key, reduce(fold.combine, map(itemgetter(1), partials)))
            for key, partials in groups
        )
        results = (
            (*key, *result)
            for key, state in merged_states
            for result in fold.finish(state)
        )
        return (
            pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))
            for chunk in batched(results, batch_size)
        )

    return (rows.sortWithinPartitions(*keys) if keys else rows).mapInArrow(run, schema)


def fold_groups(df: DataFrame, by: Names, fold: Fold, depth: int = 2) -> DataFrame:
    """Aggregate each group with ``fold`` and return its keys alongside its result rows. Keys must be scalar values.

    Input rows are never shuffled. Each task builds partial states batch by batch, and these are merged in a tree of
    ``depth`` shuffles, so even a group that spans every partition does not overload a single task.
    """
    keys = as_list(by)
    num_tasks = task_count(df.sparkSession)
    partial_fold = fold._replace(
        finish=lambda state: [(cloudpickle.dumps(state),)], schema="_summary binary"
    )

    def build_states(batches: Iterable[pa.RecordBatch]) -> KeyedIterator:
        return (
            (key, fold.summarize(rows)) for key, rows in _iter_key_runs(batches, keys)
        )

    states_df = _level(df, keys, build_states, partial_fold, _STATE_BATCH_SIZE)
    for level in range(depth - 1, 0, -1):
        branch = spark_partition_id() % math.ceil(num_tasks ** (level / depth))
        shuffled_df = (
            states_df.withColumn("_branch", branch)
            .repartition(num_tasks, *keys, "_branch")
            .drop("_branch")
        )
        states_df = _level(
            shuffled_df, keys, _deserialize_summaries, partial_fold, _STATE_BATCH_SIZE
        )
    return _level(
        states_df.repartition(num_tasks, *keys or [lit(0)]),
        keys,
        _deserialize_summaries,
        fold,
        _RESULT_BATCH_SIZE,
    )
