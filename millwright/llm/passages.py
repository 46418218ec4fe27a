"""Exact substring deduplication: remove passages that occur in an earlier document (based on Lee et al., 2022).

The index is a logarithmic number of sparse suffix array levels, sharded by each suffix's leading bytes so that any
match falls within one shard. Map tasks sort each batch of documents into a suffix array and partition it by shard. Each
shard's task scans incoming batches against its levels and merges levels of equal size. A batch is split into a bounded
number of frames; if there are more shards than that, intermediate shuffles rebatch the frames and split them further.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    desc,
    get,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millwright.columns import ColumnLike
from millwright.llm.suffix_arrays import SuffixEntryLayout, LeveledSuffixIndex
from millwright.llm.support import (
    iter_texts,
    counts_to_offsets,
    run_starts,
    iter_batches_with_cleanup,
    transient_shuffles,
    unique_column_name,
    utf8,
)
from millwright.runtime import (
    collect_bounded,
    hadoop_path,
    create_local_df,
    checkpoint_to_parquet,
    scratch_path,
    get_tuning_setting,
    task_count,
)
from millwright.sources.stored import exists

# A row holds either a frame of packed entries or an already resolved span. A frame that covers a range of shards is
# keyed by the first shard in the range, and ``routes`` holds each entry's target shard.
_ROW_SCHEMA = "shard int, entries binary, routes binary, document long, version long, start long, end long"
_SPAN_COLUMNS = ["document", "version", "start", "end"]
_SAMPLING_STRIDE = 256
_HOT_KEYS_PER_SHARD = 4
_TASKS_PER_PARTITION = 8
_RELAYS_PER_RUN = 64
_MAX_BUCKETS = 1 << 15


def _shard_capacity(spark: SparkSession) -> int:
    return get_tuning_setting(spark, "suffixesPerShard", 1 << 19)


def _build_entry_batch(
    shards: list[int], packed: list[bytes], routes: list[bytes] | None = None
) -> pa.RecordBatch:
    frame_columns = [
        pa.array(values, pa.binary())
        for values in (packed, routes or [None] * len(packed))
    ]
    columns = [
        pa.array(shards, pa.int32()),
        *frame_columns,
        *[pa.nulls(len(packed), pa.int64())] * 4,
    ]
    return pa.record_batch(columns, ["shard", "entries", "routes", *_SPAN_COLUMNS])


def _build_span_batch(spans: np.ndarray, wave: range) -> pa.RecordBatch:
    shards = wave.start + wave.step * (spans.sum(1) % len(wave))
    columns = [
        shards.astype(np.int32),
        *[pa.nulls(len(spans), pa.binary())] * 2,
        *spans.T,
    ]
    return pa.record_batch(columns, ["shard", "entries", "routes", *_SPAN_COLUMNS])


def _iter_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        yield from zip(
            batch["document"].to_pylist(),
            batch["version"].to_pylist(),
            iter_texts(batch["text"]),
        )


def _batch_chunks(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[list[np.ndarray]]:
    """Group chunks into lists of about ``batch_size`` entries in total."""
    batch, num_entries = [], 0
    for chunk in chunks:
        batch.append(chunk)
        num_entries += len(chunk)
        if num_entries >= batch_size:
            yield batch
            batch, num_entries = [], 0
    if num_entries:
        yield batch


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch], column: str = "shard"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_starts(batch[column].to_numpy()))
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )


def _pack_frames(
    layout: SuffixEntryLayout,
    entries: np.ndarray,
    shards: np.ndarray,
    shards_per_frame: int,
) -> pa.RecordBatch:
    """Pack entries into one frame per non-empty range of ``shards_per_frame`` target shards."""
    first_shards = shards // shards_per_frame * shards_per_frame
    order = np.argsort(first_shards, kind="stable")
    starts = np.flatnonzero(run_starts(first_shards[order]))
    frame_rows = np.split(order, starts)[1:]
    routes = (
        [shards[rows].astype("<i4").tobytes() for rows in frame_rows]
        if shards_per_frame > 1
        else None
    )
    return _build_entry_batch(
        first_shards[order[starts]],
        [layout.pack(entries[rows]) for rows in frame_rows],
        routes,
    )


def _reshuffle_entries(
    rows: DataFrame,
    layout: SuffixEntryLayout,
    batch_size: int,
    shards_per_frame: int,
    num_tasks: int,
) -> DataFrame:
    """Regroup entries into full batches and repack them into frames for smaller shard ranges. Spans pass through."""

    def repack_frames(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, shards, num_entries = [], [], 0
        for batch in frames:
            yield batch.filter(batch["entries"].is_null())
            for packed, routes in zip(
                *batch.select(["entries", "routes"]).drop_null().columns
            ):
                entries.append(layout.unpack(packed.as_py()))
                shards.append(np.frombuffer(routes.as_py(), "<i4"))
                num_entries += len(entries[-1])
                if num_entries >= batch_size:
                    yield _pack_frames(
                        layout,
                        np.concatenate(entries),
                        np.concatenate(shards),
                        shards_per_frame,
                    )
                    entries, shards, num_entries = [], [], 0
        if num_entries:
            yield _pack_frames(
                layout,
                np.concatenate(entries),
                np.concatenate(shards),
                shards_per_frame,
            )

    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            _split_batches_by_shard(batches, "route"),
            lambda batch: batch["route"][0].as_py(),
        )
        return iter_batches_with_cleanup(
            out
            for _, group in groups
            for out in repack_frames(batch.drop_columns("route") for batch in group)
        )

    # Sort deterministically so that a retried task produces the same frames.
    row_hash = xxhash64("entries", *_SPAN_COLUMNS)
    route = when(isnotnull("entries"), col("shard")).otherwise(-1)
    partitioned_df = rows.withColumn("route", route).repartition(
        num_tasks, "shard", pmod(row_hash, _RELAYS_PER_RUN)
    )
    return partitioned_df.sortWithinPartitions("route", row_hash).mapInArrow(
        repack_partition, _ROW_SCHEMA
    )


def _select_versioned_texts(
    docs: DataFrame, key: str, text: str, version: Column
) -> DataFrame:
    texts_df = docs.filter(col(key).isNotNull()).select(
        col(key).cast("long"), version, utf8(text)
    )
    return texts_df.toDF("document", "version", "text")


def _version_column(docs: DataFrame, key: str, text: str) -> Column:
    """Return a checksum that distinguishes texts sharing a key. If keys are unique, use 0 to keep entries small."""
    keys_are_unique = (
        docs.groupBy(col(key).alias("key"))
        .count()
        .filter("count > 1 AND key IS NOT NULL")
        .isEmpty()
    )
    return lit(0).cast("long") if keys_are_unique else crc32(utf8(text))


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``spans`` array per text. Text length bounds the group size."""
    window = Window.partitionBy("document", "version").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("opens", col("start") > max_previous_end)
        .withColumn(
            "run",
            count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("document", "version", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document", "version")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


@contextmanager
def _temporary_levels_table(
    spark: SparkSession, folder: str, buckets: int
) -> Iterator[str]:
    """Temporarily register a folder's levels as a table so that Spark knows how they are bucketed.

    The files, and DataFrames created from the table, remain valid after it is dropped.
    """
    table, (file_system, path) = f"millwright_{uuid.uuid4().hex}", hadoop_path(
        spark, f"{folder}/levels"
    )
    table_ddl = f"(shard int, entries binary) USING parquet CLUSTERED BY (shard) INTO {buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table} {table_ddl} LOCATION {{path}}",
        path=file_system.makeQualified(path).toString(),
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")


@dataclass(frozen=True)
class PassageIndex:
    """An index of all ``length``-byte passages in the documents added so far, used to deduplicate new batches.

    ``levels`` has one row per level of each of the ``shards``. ``crowded`` holds the hashes of hot keys: suffix keys
    that occur in so many distinct contexts (such as a common line) that their windows are sharded individually.

    Levels are stored bucketed by shard, so only the new batch is shuffled.
    """

    length: int
    shards: int
    crowded: tuple[int, ...] = ()
    levels: DataFrame | None = None

    @classmethod
    def sized_for(
        cls,
        docs: DataFrame,
        text: str = "text",
        length: int = 50,
        growth_factor: float = 1,
    ) -> "PassageIndex":
        """Create an empty index whose shards each fit in a task at ``growth_factor`` times the size of ``docs``.

        Sizes are estimated by sampling every 256th entry. They affect only partitioning, never results. A hot key
        fills at least a quarter of a shard, so there are at most four per shard.
        """
        spark = docs.sparkSession
        layout = SuffixEntryLayout(length)

        def sample_entry_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            samples = (
                entries[::_SAMPLING_STRIDE].copy()
                for entries in layout.entries(_iter_documents(batches))
            )
            for entries in map(np.concatenate, _batch_chunks(samples, 1 << 14)):
                hashes = [
                    layout.hashes(entries, size)
                    for size in (layout.depth, layout.text_bytes)
                ]
                yield pa.record_batch(hashes, ["key", "surroundings"])

        texts_df = docs.select(
            lit(0).alias("document"), lit(0).alias("version"), utf8(text).alias("text")
        )
        sample_df = checkpoint_to_parquet(
            texts_df.mapInArrow(sample_entry_hashes, "key long, surroundings long")
        )
        sample_size = sample_df.count()
        min_shards = math.ceil(
            growth_factor * sample_size * _SAMPLING_STRIDE / _shard_capacity(spark)
        )
        num_shards = max(min_shards, task_count(spark))
        max_hot_keys = _HOT_KEYS_PER_SHARD * num_shards
        hot_keys_df = (
            sample_df.distinct()
            .groupBy("key")
            .count()
            .filter(col("count") > max(sample_size / max_hot_keys, 4))
        )
        return cls(
            length,
            num_shards,
            tuple(
                row.key
                for row in collect_bounded(hot_keys_df, max_hot_keys, "crowded keys")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PassageIndex":
        """Load an index that ``extended`` wrote to ``folder``."""
        length, num_shards, hot_keys = spark.read.parquet(f"{folder}/layout").first()
        index = cls(length, num_shards, tuple(hot_keys))
        with _temporary_levels_table(spark, folder, index._buckets) as table:
            return replace(index, levels=spark.table(table))

    def extended(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        folder: str | None = None,
    ) -> "PassageIndex":
        """Return an index with ``docs`` added, written to a new ``folder`` or this application's scratch storage."""
        spark = docs.sparkSession
        folder = folder or scratch_path(spark, "passages")
        if exists(spark, f"{folder}/levels"):
            raise FileExistsError(f"{folder} holds an index already.")
        texts_df = _select_versioned_texts(
            docs, key, text, _version_column(docs, key, text)
        )
        with transient_shuffles(spark), _temporary_levels_table(
            spark, folder, self._buckets
        ) as table:
            for wave in self._waves(spark):
                self._updated(texts_df, wave, with_levels=True).select(
                    "shard", "entries"
                ).dropna().write.insertInto(table)
        metadata = [(self.length, self.shards, list(self.crowded))]
        create_local_df(
            spark, metadata, "length int, shards int, crowded array<long>"
        ).write.parquet(f"{folder}/layout")
        return self.load(spark, folder)

    def with_repeats(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        output_col: str = "spans",
    ) -> DataFrame:
        """Add the spans that also occur under a smaller key in ``docs`` or the index. See ``with_repeated_spans``."""
        spark = docs.sparkSession
        version = _version_column(docs, key, text)
        texts_df = _select_versioned_texts(docs, key, text, version)
        with transient_shuffles(spark):
            wave_dfs = [
                checkpoint_to_parquet(
                    self._updated(texts_df, wave).select(_SPAN_COLUMNS)
                )
                for wave in self._waves(spark)
            ]
            spans_df = checkpoint_to_parquet(
                _merge_spans(reduce(DataFrame.union, wave_dfs))
            )
        temp_cols = [
            unique_column_name(column, [*docs.columns, output_col])
            for column in spans_df.columns
        ]
        joined_df = docs.join(
            spans_df.toDF(*temp_cols),
            (col(key) == col(temp_cols[0])) & (version == col(temp_cols[1])),
            "left",
        )
        return joined_df.withColumn(output_col, coalesce(temp_cols[2], array())).drop(
            *temp_cols
        )

    @property
    def _buckets(self) -> int:
        return min(self.shards, _MAX_BUCKETS)

    def _waves(self, spark: SparkSession) -> list[range]:
        """Split the shards into waves that are processed sequentially.

        Entries are about twice the size of their texts, so only one wave's entries are kept on disk at a time.
        """
        num_waves = min(get_tuning_setting(spark, "suffixWaves", 2), self.shards)
        return [
            range(first_shard, self.shards, num_waves)
            for first_shard in range(num_waves)
        ]

    def _runs(self, spark: SparkSession) -> list[int]:
        """Return the number of shards per frame after each shuffle, ending with 1."""
        fan_out = max(get_tuning_setting(spark, "suffixFramesPerBatch", 4096), 2)
        range_sizes = [1]
        while range_sizes[0] * fan_out < self.shards:
            range_sizes.insert(0, range_sizes[0] * fan_out)
        return range_sizes

    def _suffix_arrays(
        self, texts_df: DataFrame, wave: range, batch_size: int, shards_per_frame: int
    ) -> DataFrame:
        """Build each batch's suffix array for a wave's shards, resolving in-batch duplicates before any shuffle."""
        layout = SuffixEntryLayout(self.length)
        num_shards = self.shards
        hot_keys = np.array(self.crowded, np.int64)

        def is_in_wave(hashes: np.ndarray) -> np.ndarray:
            return hashes % num_shards % wave.step == wave.start

        def filter_entries(entries: np.ndarray) -> np.ndarray:
            keys = layout.hashes(entries, layout.depth)
            return entries[is_in_wave(keys) | np.isin(keys, hot_keys)]

        def partition_by_shard(
            suffix_array: np.ndarray, prefix_bytes: int
        ) -> pa.RecordBatch:
            return _pack_frames(
                layout,
                suffix_array,
                layout.hashes(suffix_array, prefix_bytes) % num_shards,
                shards_per_frame,
            )

        def build_suffix_arrays(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _batch_chunks(
                map(filter_entries, layout.entries(_iter_documents(batches))),
                batch_size,
            ):
                suffix_array, duplicate_spans = layout.suffix_array(batch)
                is_hot = np.isin(layout.hashes(suffix_array, layout.depth), hot_keys)
                yield from (
                    _build_span_batch(duplicate_spans, wave),
                    partition_by_shard(suffix_array[~is_hot], layout.depth),
                )
                hot_windows = layout.single_windows(suffix_array[is_hot])
                for windows in _batch_chunks(
                    (
                        w[is_in_wave(layout.hashes(w, layout.length))]
                        for w in hot_windows
                    ),
                    batch_size,
                ):
                    suffix_array, duplicate_spans = layout.suffix_array(windows)
                    yield from (
                        _build_span_batch(duplicate_spans, wave),
                        partition_by_shard(suffix_array, layout.length),
                    )

        # A retried task must form the same batches, since they determine which shard receives a duplicate.
        sorted_df = texts_df.sortWithinPartitions("document", "version")
        return sorted_df.mapInArrow(
            lambda batches: iter_batches_with_cleanup(build_suffix_arrays(batches)),
            _ROW_SCHEMA,
        )

    def _updated(
        self, texts_df: DataFrame, wave: range, with_levels: bool = False
    ) -> DataFrame:
        """Add texts to a wave's shards and return the duplicate spans found, plus the new levels if ``with_levels``."""
        layout = SuffixEntryLayout(self.length)
        capacity = _shard_capacity(texts_df.sparkSession)

        def update_shard(
            shard: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            levels = LeveledSuffixIndex(layout, capacity // 8)
            for batch in batches:
                resolved_spans = batch.select(_SPAN_COLUMNS).drop_null()
                yield _build_span_batch(
                    np.column_stack(
                        [column.to_numpy() for column in resolved_spans.columns]
                    ),
                    wave,
                )
                for entries, is_stored in zip(
                    *batch.select(["entries", "stored"]).drop_null().columns
                ):
                    insert_entries = levels.restore if is_stored.as_py() else levels.add
                    insert_entries(layout.unpack(entries.as_py()))
                yield from (
                    _build_span_batch(spans, wave) for spans in levels.take_spans()
                )
            levels.settle()
            yield from (_build_span_batch(spans, wave) for spans in levels.take_spans())
            for suffix_array in levels.arrays if with_levels else ():
                yield _build_entry_batch([shard], [layout.pack(suffix_array)])

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_batches in groupby(
                _split_batches_by_shard(batches),
                lambda batch: batch["shard"][0].as_py(),
            ):
                yield from iter_batches_with_cleanup(update_shard(shard, shard_batches))

        def update_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return iter_batches_with_cleanup(update_shard(key[0].as_py(), batches))

        # A very large corpus has more shards than Spark can schedule tasks, so a task may process several in sequence.
        num_tasks = min(
            len(wave), _TASKS_PER_PARTITION * task_count(texts_df.sparkSession)
        )
        batch_size, (initial_range_size, *later_range_sizes) = max(
            capacity // 2, 1
        ), self._runs(texts_df.sparkSession)
        rows = self._suffix_arrays(texts_df, wave, batch_size, initial_range_size)
        for range_size in later_range_sizes:
            rows = _reshuffle_entries(rows, layout, batch_size, range_size, num_tasks)
        rows = rows.withColumn("stored", lit(False))
        if self.levels is not None:
            stored_df = self.levels.filter(
                col("shard") % wave.step == wave.start
            ).withColumn("stored", lit(True))
            combined_df = rows.repartition(self._buckets, "shard").unionByName(
                stored_df, allowMissingColumns=True
            )
            return (
                combined_df.sortWithinPartitions("shard", desc("stored"))
                .groupBy("shard")
                .applyInArrow(update_group, _ROW_SCHEMA)
            )
        partitioned_df = rows.repartitionById(
            num_tasks, (col("shard") / wave.step).cast("int") % num_tasks
        )
        return partitioned_df.sortWithinPartitions("shard", desc("stored")).mapInArrow(
            update_partition, _ROW_SCHEMA
        )


def with_repeated_spans(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 50,
    output_col: str = "spans",
) -> DataFrame:
    """Add each text's duplicate spans: bytes in a ``length``-byte substring also found under a smaller integer key.

    Spans are the sorted ``start`` and ``end`` offsets of maximal byte ranges, written to ``output_col`` and replacing
    any existing column of that name. Matches never cross document boundaries and are evaluated on the original input.
    Duplicates within one text or between rows with the same key are ignored, so duplicate rows get identical results.
    Null and short texts have no spans, and rows with null keys are excluded from matching. Texts of any length are
    processed in slices. Empty input returns no rows.
    """
    return PassageIndex.sized_for(docs, text, length).with_repeats(
        docs, key, text, output_col
    )


def _iter_retained_slices(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    starts, ends = (column.to_numpy() for column in spans.flatten().flatten())
    offsets = counts_to_offsets(spans.value_lengths().to_numpy())
    for text, first, last in zip(iter_texts(texts), offsets, offsets[1:]):
        yield [
            text[start:end]
            for start, end in zip(
                [0, *ends[first:last]], [*starts[first:last], len(text)]
            )
        ]


def bytes_outside_spans(text: ColumnLike, spans: ColumnLike) -> Column:
    """Return the bytes of a text outside its spans. A null text yields empty bytes."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_retained_slices(texts, span_lists)), pa.binary()
        )

    return arrow_udf(remove_spans, "binary")(utf8(text), spans)


def text_outside_spans(text: ColumnLike, spans: ColumnLike) -> Column:
    """Return the characters of a text that are entirely outside its spans. A null text stays null."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        retained = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_retained_slices(texts, span_lists)
        )
        return pa.array(map(str.encode, retained), pa.string())

    return when(isnotnull(text), arrow_udf(remove_spans, "string")(utf8(text), spans))


def remove_repeated_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from each text, keeping the same columns.

    Characters that a span only partly covers are also removed. Rows whose entire text is duplicated are dropped; rows
    whose text was already null or empty are kept.
    """
    spans_col = unique_column_name("spans", docs.columns)
    first_span = get(spans_col, 0)
    is_fully_duplicated = (first_span["end"] - first_span["start"]).eqNullSafe(
        octet_length(utf8(text))
    )
    annotated_df = with_repeated_spans(docs, key, text, length, spans_col)
    return (
        annotated_df.filter(~is_fully_duplicated)
        .withColumn(text, text_outside_spans(text, spans_col))
        .drop(spans_col)
    )
