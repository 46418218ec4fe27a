"""Exact counts of all frequent phrases (n-grams) in a corpus.

1. Texts are tokenized once and stored in chunks, each with its own dictionary.
2. Each group's frequent words get ids in descending order of frequency, and a join attaches the ids to each chunk. A
   rare word cannot be part of a frequent phrase, so it is treated as punctuation.
3. Each task counts the longest phrase starting at each word in a HAT-trie, and spills subtrees as sorted runs.
4. Runs are partitioned by prefix and merged. Shorter phrases are counted by summing adjacent rows of the merged run.

A phrase's partition key is its prefix up to and including the first non-hot word, so no key occurs more often than a
non-hot word does. Phrases made only of hot words have no such prefix and are counted under their own keys.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from millwright.columns import ColumnLike, as_column, desc
from millwright.functions.hashing import hash_bucket
from millwright.functions.vectors import from_matrix
from millwright.llm.hat_trie import (
    WORD_ID_DTYPE,
    Counts,
    HatTrie,
    key_dtype,
    merge_runs,
    hash_phrases,
)
from millwright.llm.support import (
    iter_text_chunks,
    run_starts,
    iter_batches_with_cleanup,
    utf8,
)
from millwright.llm.words import (
    Words,
    decompress_array,
    to_single_row_list,
    compress_array,
    store_large_rows,
)
from millwright.operators.windows import row_number
from millwright.runtime import (
    make_loop_checkpointer,
    checkpoint_to_parquet,
    scratch_path,
    get_tuning_setting,
    task_count,
)

# Spaces only separate words; punctuation also ends a phrase.
SPACES = b" \t"
PUNCTUATION = b".,;:!?\n\v\f\r"

_CHUNK_BYTES = 1 << 23
_PHRASES_PER_BATCH = 1 << 18
_PARTITIONS_PER_TASK = 16
_RUNS_SCHEMA = "part long, keys binary, counts binary"


class PhraseCounts(NamedTuple):
    """The ``group``, ``words`` and ``count`` of each frequent phrase, and the ``total`` word count per ``group``."""

    phrases: DataFrame
    totals: DataFrame


@dataclass(frozen=True)
class _PhraseCounter:
    """Executor-side counting steps. Word ids from 1 to ``hot_words`` are hot; id 0 terminates a phrase."""

    width: int
    hot_words: int
    partitions: int
    trie_keys: int

    def runs(
        self, batches: Iterable[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        """Count the phrases in a task's chunks and yield sorted runs, each covering ``span`` adjacent partitions."""
        trie = HatTrie(self.width, max(self.trie_keys // 32, 1))
        for ids in _iter_word_ids(batches):
            windows = sliding_window_view(np.pad(ids, (0, self.width)), self.width)
            for start in range(0, len(windows), _PHRASES_PER_BATCH):
                trie.add(self._keys(windows[start : start + _PHRASES_PER_BATCH]))
                if trie.size > self.trie_keys:
                    yield self._cut(trie.spill(keep=self.trie_keys // 8), span)
        yield self._cut(trie.spill(), span)

    def finer_runs(
        self, batches: Iterable[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        """Merge the runs in each salt bucket and split the result into smaller ranges of ``span`` partitions."""
        return (self._cut(run, span) for run in self._merged(batches))

    def frequent(
        self, batches: Iterable[pa.RecordBatch], min_count: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``ids`` and ``count`` of each frequent phrase. The input must contain complete partitions."""
        for run in self._merged(batches):
            phrases = run.phrases
            hot_prefix_lengths = self._hot_lead(phrases)
            lengths = np.count_nonzero(phrases, axis=1)
            for size in range(2, self.width + 1):
                rows = np.flatnonzero(
                    (lengths == size) | (hot_prefix_lengths < size) & (size < lengths)
                )
                totals = Counts.of(phrases[rows, :size], run.counts[rows]).collapsed()
                frequent = totals.at(totals.counts >= min_count)
                yield pa.record_batch(
                    {
                        "ids": from_matrix(frequent.phrases.astype(np.int64)),
                        "count": frequent.counts,
                    }
                )

    def _hot_lead(self, phrases: np.ndarray) -> np.ndarray:
        """Count the leading hot words in each phrase."""
        prefix_lengths = np.zeros(len(phrases), np.int16)
        for position, word_ids in enumerate(phrases.T):
            prefix_lengths += (
                (prefix_lengths == position)
                & (word_ids > 0)
                & (word_ids <= self.hot_words)
            )
        return prefix_lengths

    def _keys(self, windows: np.ndarray) -> Counts:
        longest = windows[(windows[:, 0] > 0) & (windows[:, 1] > 0)]
        for position in range(3, self.width):
            longest[:, position] *= longest[:, position - 1] > 0
        hot_prefix_lengths = self._hot_lead(longest)
        positions = np.arange(self.width)
        hot_prefixes = [
            longest[(hot_prefix_lengths >= size) & (longest[:, size] > 0)]
            * (positions < size)
            for size in positions[2:]
        ]
        phrases = np.vstack([longest, *hot_prefixes])
        return Counts.of(phrases, np.ones(len(phrases), np.int64))

    def _cut(self, run: Counts, span: int) -> pa.RecordBatch:
        prefixes = run.phrases * (
            np.arange(self.width) <= self._hot_lead(run.phrases)[:, None]
        )
        range_ids = hash_phrases(prefixes) % self.partitions // span
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(self.partitions)), kind="stable"
        )
        starts = np.flatnonzero(run_starts(range_ids[order]))
        splits = [run.at(rows) for rows in np.split(order, starts)[1:]]
        keys = pa.array(
            [compress_array(split.keys, key_dtype(self.width)) for split in splits],
            pa.binary(),
        )
        counts = pa.array(
            [compress_array(split.counts, np.int64) for split in splits], pa.binary()
        )
        return pa.record_batch(
            {"part": range_ids[order[starts]], "keys": keys, "counts": counts}
        )

    def _merged(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Counts]:
        rows = (row for batch in batches for row in batch.to_pylist())
        dtype = key_dtype(self.width)
        for _, bucket_rows in groupby(rows, lambda row: (row["part"], row["share"])):
            yield merge_runs(
                [
                    Counts(
                        decompress_array(row["keys"], dtype),
                        decompress_array(row["counts"], np.int64),
                    )
                    for row in bucket_rows
                ]
            )


def _tokenize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per text chunk: its (group, word) dictionary ``entries``, and ``tokens`` as 1-based indices."""
    for groups, texts in (batch.columns for batch in batches):
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            chunk_groups = groups[: len(chunk)].dictionary_encode()
            groups = groups[len(chunk) :]
            words = Words.of(chunk, SPACES + PUNCTUATION)
            vocabulary, codes = words.coded()
            pairs = pa.array(
                codes << 32 | np.repeat(chunk_groups.indices.to_numpy(), words.per_text)
            ).dictionary_encode()
            unique_pairs = pairs.dictionary.to_numpy()
            indices = pairs.indices.to_numpy()
            fields = (
                chunk_groups.dictionary.take(unique_pairs & 0xFFFFFFFF),
                vocabulary.take(unique_pairs >> 32),
                np.bincount(indices),
            )
            entries = pa.StructArray.from_arrays(fields, ["group", "word", "count"])
            tokens = np.insert(indices + 1, words.first_after(PUNCTUATION), 0)
            yield pa.record_batch(
                {
                    "entries": to_single_row_list(entries),
                    "tokens": [compress_array(tokens, np.int32)],
                }
            )


def _iter_word_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each chunk as an array of word ids, with 0 for punctuation and rare words."""
    for batch in batches:
        for compressed_tokens, id_mapping in zip(batch["tokens"], batch["known"]):
            tokens = decompress_array(compressed_tokens.as_py(), np.int32)
            indices, ids = (field.to_numpy() for field in id_mapping.values.flatten())
            lookup = np.zeros(tokens.max() + 1, np.uint32)
            lookup[indices + 1] = ids
            yield lookup[tokens]


def _count_frequent_phrases(
    encoded_df: DataFrame, counter: _PhraseCounter, min_count: int, num_tasks: int
) -> DataFrame:
    """Count phrases and merge the sorted runs. Fan-out is bounded, so high partition counts need extra passes."""
    fan_out = max(
        get_tuning_setting(encoded_df.sparkSession, "phraseRunPieces", 1024), 2
    )
    span = 1
    while span * fan_out < counter.partitions:
        span *= fan_out

    def shuffle_runs(runs_df: DataFrame, num_salts: int) -> DataFrame:
        salted_df = runs_df.withColumn(
            "share", hash_bucket(num_salts, "keys") if num_salts > 1 else lit(0)
        )
        return salted_df.repartition(num_tasks, "part", "share").sortWithinPartitions(
            "part", "share"
        )

    def apply_step(df: DataFrame, step, schema: str) -> DataFrame:
        return df.mapInArrow(
            lambda batches: iter_batches_with_cleanup(step(batches)), schema
        )

    runs_df, checkpoint_runs = (
        apply_step(encoded_df, partial(counter.runs, span=span), _RUNS_SCHEMA),
        make_loop_checkpointer(),
    )
    while span > 1:
        runs_df = checkpoint_runs(
            apply_step(
                shuffle_runs(runs_df, span),
                partial(counter.finer_runs, span=span // fan_out),
                _RUNS_SCHEMA,
            )
        )
        span //= fan_out
    return checkpoint_to_parquet(
        apply_step(
            shuffle_runs(runs_df, 1),
            partial(counter.frequent, min_count=min_count),
            "ids array<long>, count long",
        )
    )


def count_phrases(
    docs: DataFrame,
    text: ColumnLike,
    group: ColumnLike,
    max_words: int = 4,
    min_count: int = 30,
) -> PhraseCounts:
    """Count all words and phrases of up to ``max_words`` words that occur at least ``min_count`` times in a group.

    A to Z are lowercased, phrases never cross ``PUNCTUATION``, and overlapping occurrences count. Groups are compared
    as strings, with null mapped to ``und``. Null and empty texts have no words, texts are never truncated, and rows
    are not deduplicated. Other columns are not read, and empty input returns empty results.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("Phrases need at least two words and one occurrence.")
    spark = docs.sparkSession
    texts_df = docs.select(
        coalesce(as_column(group).cast("string"), lit("und")), utf8(text)
    ).toDF("group", "text")
    schema = (
        "entries array<struct<group: string, word: binary, count: long>>, tokens binary"
    )
    tokenized_df = texts_df.mapInArrow(
        lambda batches: iter_batches_with_cleanup(_tokenize_chunks(batches)), schema
    )
    chunks_df = store_large_rows(
        tokenized_df.withColumn("portion", monotonically_increasing_id()),
        scratch_path(spark, "words"),
    )
    entries_df = chunks_df.select(
        "portion", posexplode("entries").alias("place", "entry")
    ).selectExpr(
        "portion", "place", "entry.group", "string(entry.word) AS word", "entry.count"
    )
    word_counts_df = checkpoint_to_parquet(
        entries_df.groupBy("group", "word").agg(F.sum("count").alias("count"))
    )
    vocabulary_df = checkpoint_to_parquet(
        row_number(
            word_counts_df.filter(col("count") >= min_count),
            (),
            [desc("count"), "group", "word"],
            "id",
        )
    )

    phrases_per_task = get_tuning_setting(spark, "phrasesPerTask", 1 << 20)
    agg_exprs = (
        count("*"),
        zeroifnull(F.sum("count")),
        count_if(col("count") > phrases_per_task // 4),
    )
    vocabulary_size, num_tokens, num_hot_words = vocabulary_df.agg(*agg_exprs).first()
    if vocabulary_size > np.iinfo(WORD_ID_DTYPE).max:
        raise ValueError(
            f"{vocabulary_size} frequent words are too many for ids of 32 bits; raise min_count."
        )
    num_tasks = max(
        task_count(spark),
        math.ceil(num_tokens / phrases_per_task / _PARTITIONS_PER_TASK),
    )
    counter = _PhraseCounter(
        max_words,
        num_hot_words,
        max(math.ceil(num_tokens / phrases_per_task), 4 * num_tasks),
        phrases_per_task,
    )
    id_mappings_df = (
        entries_df.join(vocabulary_df.drop("count"), ["group", "word"])
        .repartition(num_tasks, "portion")
        .groupBy("portion")
        .agg(collect_list(struct("place", "id")).alias("known"))
    )
    tokens_df = chunks_df.select("portion", "tokens").repartition(num_tasks, "portion")
    # Sort deterministically so that a retried task spills the same runs.
    encoded_df = tokens_df.join(
        id_mappings_df.hint("merge"), "portion"
    ).sortWithinPartitions("portion")

    decoded_phrases_df = (
        _count_frequent_phrases(encoded_df, counter, min_count, num_tasks)
        .select("*", posexplode("ids").alias("place", "id"))
        .join(vocabulary_df.drop("count"), "id")
        .groupBy("group", "ids", "count")
        .agg(sort_array(collect_list(struct("place", "word")))["word"].alias("words"))
    )
    unigrams_df = vocabulary_df.select("group", array("word").alias("words"), "count")
    totals_df = word_counts_df.groupBy("group").agg(F.sum("count").alias("total"))
    return PhraseCounts(
        checkpoint_to_parquet(unigrams_df.unionByName(decoded_phrases_df.drop("ids"))),
        totals_df,
    )
