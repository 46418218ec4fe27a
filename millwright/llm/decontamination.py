"""Detect benchmark contamination in documents using approximate substring matching.

If an item is split into k + 1 pieces, any occurrence with at most k edits leaves one piece intact. A fingerprint table
finds exact hits for all pieces in one pass over a text, and Myers' bit-parallel algorithm (1999) computes the edit
distance around them. Two q-gram count filters prune the hits first, using the fact that an edit affects at most one of
a pattern's non-overlapping 4-grams. The first filter rejects chance hits: some group of adjacent pieces has fewer edits
than pieces, so most q-grams of the hit's group must occur next to it. The second rejects passages that match only part
of an item: all but k of the whole item's q-grams must occur nearby.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    isnotnull,
    sha2,
    size,
    sort_array,
    when,
)

from millwright.functions.hashing import hash_bucket
from millwright.llm.piece_table import (
    MAX_PIECE_LENGTH,
    HASH_MULTIPLIER,
    PieceTable,
    hash_slots,
)
from millwright.llm.support import (
    code_points,
    iter_texts,
    counts_to_offsets,
    iter_text_chunks,
    concat_ranges,
    readable,
    run_starts,
    unique_column_name,
    utf8,
)
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting

_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int>>"
_QGRAM_SIZE = 4
_PIECES_PER_GROUP = 3
_GROUP_CHARS = 8 * _QGRAM_SIZE
_MARGIN = 2 * _GROUP_CHARS
_HITS_PER_BATCH = 1 << 13
_QGRAMS_PER_BATCH = 1 << 14


def _normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text."""
    if pattern in text:
        return 0
    char_masks = dict.fromkeys(pattern + text, 0)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    high_bit = 1 << (len(pattern) - 1)
    all_ones = (1 << len(pattern)) - 1
    v_pos = all_ones
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for match_mask in map(char_masks.get, text):
        vertical = match_mask | v_neg
        horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | (all_ones ^ (horizontal | v_pos))
        h_neg = v_pos & horizontal
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = all_ones & (h_neg | (all_ones ^ (vertical | h_pos)))
        v_neg = h_pos & vertical
    return min_distance


def _split_evenly(length: int, count: int) -> list[tuple[int, int]]:
    return list(pairwise(length * i // count for i in range(count + 1)))


def _group_piece_bounds(length: int, max_edits: int) -> list[list[tuple[int, int]]]:
    """Return an item's piece bounds by group, avoiding a small remainder group that any chance hit would pass."""
    pieces = _split_evenly(length, max_edits + 1)
    return [
        pieces[start:end]
        for start, end in _split_evenly(
            len(pieces), max(len(pieces) // _PIECES_PER_GROUP, 1)
        )
    ]


def _encode_qgrams(characters: np.ndarray) -> np.ndarray:
    """Encode the q-gram at each position as an integer. Only low bytes are used, so filters may see false positives."""
    low_bytes = np.pad(characters.astype(np.uint8), (0, _QGRAM_SIZE))
    return np.ndarray(len(characters), np.uint32, low_bytes, strides=(1,)).copy()


def _batch_indices_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split row indices into consecutive batches whose sizes sum to about ``target_size``."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(run_starts(np.cumsum(sizes) // target_size)),
    )[1:]


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans of the same item. Each array column is (item index, start, end)."""
    item_idx, start, end = spans[:, np.lexsort(spans[::-1])]
    item_offset = item_idx * (end.max(initial=0) + 1)
    first_idx = np.flatnonzero(
        item_offset + start
        > np.append(-1, np.maximum.accumulate(item_offset + end))[:-1]
    )
    return np.array(
        [item_idx[first_idx], start[first_idx], np.maximum.reduceat(end, first_idx)]
    )


class BenchmarkMatcher:
    """Finds benchmark items that occur in texts with at most ``error_rate`` edits per character of the item.

    ``measured`` counts the candidate spans whose edit distance has been computed.
    """

    def __init__(self, items: Iterable[tuple[int | None, str]], error_rate: float):
        self.ids: dict[str, set] = {}
        for item_id, text in items:
            self.ids.setdefault(_normalize_text(text), set()).add(item_id)
        self.items = [item for item in self.ids if item]
        self.lengths = np.array([len(item) for item in self.items], np.int64)
        self.budgets = (self.lengths * error_rate + 1e-9).astype(np.int64)
        postings, groups = {}, []
        for item_idx, (item, max_edits) in enumerate(
            zip(self.items, self.budgets.tolist())
        ):
            for pieces in _group_piece_bounds(len(item), max_edits):
                # A prefix has no more edits than the full string, so long pieces and groups are prefiltered by prefix.
                group_start = pieces[0][0]
                group_end = min(pieces[-1][1], pieces[0][0] + _GROUP_CHARS)
                for start, stop in pieces:
                    stop = min(stop, start + MAX_PIECE_LENGTH)
                    postings.setdefault(item[start:stop], []).append(
                        (len(groups), stop - group_start, item_idx, stop)
                    )
                groups.append((item[group_start:group_end], len(pieces) - 1))
        self.pieces = PieceTable(list(postings))
        self.use_offsets = counts_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self.uses = np.array(
            [entry for entries in postings.values() for entry in entries], np.int32
        ).reshape(-1, 4)
        padded = "".join(text.ljust(_GROUP_CHARS, "\0") for text, _ in groups)
        self.group_grams = (
            _encode_qgrams(code_points(padded))[::_QGRAM_SIZE]
            .reshape(-1, _GROUP_CHARS // _QGRAM_SIZE)
            .copy()
        )
        self.grams_needed = np.array(
            [len(text) // _QGRAM_SIZE - edits for text, edits in groups], np.int8
        )
        self.slack = max((edits for _, edits in groups), default=0)
        aligned_text = "".join(
            item[: len(item) // _QGRAM_SIZE * _QGRAM_SIZE] for item in self.items
        )
        self.item_grams = _encode_qgrams(code_points(aligned_text))[
            ::_QGRAM_SIZE
        ].copy()
        self.gram_offsets = counts_to_offsets(self.lengths // _QGRAM_SIZE)
        self.measured = 0

    def matches(self, texts: Sequence[str]) -> list[list[dict]]:
        """Return the ``item_id`` and minimum edit ``distance`` of every matching item, for each text."""
        texts = [_normalize_text(text) for text in texts]
        joined = "\n".join(texts)
        offsets = counts_to_offsets([len(text) + 1 for text in texts])
        spans = self._candidates(code_points(joined), offsets)
        self.measured += spans.shape[1]
        min_distances = [{} for _ in texts]
        for row, item_idx, start, end in zip(
            np.searchsorted(offsets, spans[1], "right") - 1, *spans.tolist()
        ):
            item = self.items[item_idx]
            if (
                distance := substring_distance(item, joined[start:end])
            ) <= min_distances[row].get(item, self.budgets[item_idx]):
                min_distances[row][item] = distance
        return [
            [
                {"item_id": item_id, "distance": distance}
                for item, distance in by_item.items()
                for item_id in self.ids[item]
            ]
            for by_item in min_distances
        ]

    def _candidates(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return candidate spans as (item index, start, end) columns, each within a single text."""
        qgrams = _encode_qgrams(np.pad(characters, _MARGIN))
        candidates = [np.zeros((3, 0), np.int64)]
        for last_pos, posting_idx in self._plausible_hits(characters, qgrams):
            _, _, item_idx, item_offset = self.uses.take(posting_idx, axis=0).T
            row = np.searchsorted(offsets, last_pos, "right") - 1
            start = last_pos + 1 - item_offset
            max_edits = self.budgets[item_idx]
            bounds = np.clip(
                [start - max_edits, start + self.lengths[item_idx] + max_edits],
                offsets[row],
                offsets[row + 1] - 1,
            )
            spans = _merge_overlapping_spans(np.vstack([item_idx, bounds]))
            for batch in _batch_indices_by_size(
                spans[2] - spans[1] + self.lengths[spans[0]], 2 * _QGRAMS_PER_BATCH
            ):
                candidates.append(
                    spans[:, batch[self._have_enough_grams(*spans[:, batch], qgrams)]]
                )
        return _merge_overlapping_spans(np.hstack(candidates))

    def _hits(self, characters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of exact hits as (last positions, posting indices). Many items may share a piece."""
        for last_pos, piece in self.pieces.hits(characters):
            starts = self.use_offsets[piece]
            counts = self.use_offsets[piece + 1] - self.use_offsets[piece]
            for batch in _batch_indices_by_size(counts, _HITS_PER_BATCH):
                yield np.repeat(last_pos[batch], counts[batch]), concat_ranges(
                    starts[batch], counts[batch]
                )

    def _plausible_hits(
        self, characters: np.ndarray, qgrams: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of hits that have enough of their group's q-grams nearby."""
        windows = sliding_window_view(qgrams, _GROUP_CHARS + 2 * self.slack)
        buffer = np.zeros((2, 0), np.int64)
        for last_pos, posting_idx in self._hits(characters):
            group, group_offset, _, _ = self.uses.take(posting_idx, axis=0).T
            context = windows[
                np.maximum(last_pos + 1 - group_offset - self.slack + _MARGIN, 0)
            ].T.copy()
            expected = self.group_grams.take(group, axis=0).T.copy()
            matched = False
            for shift in range(2 * self.slack + 1):
                matched |= (
                    context[shift : shift + _GROUP_CHARS : _QGRAM_SIZE] == expected
                )
            passes_filter = matched.sum(0, np.int8) >= self.grams_needed[group]
            buffer = np.hstack(
                [buffer, [last_pos[passes_filter], posting_idx[passes_filter]]]
            )
            if buffer.shape[1] >= _HITS_PER_BATCH:
                yield buffer
                buffer = buffer[:, :0]
        yield buffer

    def _have_enough_grams(
        self,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        qgrams: np.ndarray,
    ) -> np.ndarray:
        """Check that each span's count of missing item q-grams is within the edit budget.

        Hash collisions can only cause false positives.
        """
        sizes = end - start
        counts = self.lengths[item_idx] // _QGRAM_SIZE
        key_prefixes = np.arange(len(item_idx), dtype=np.uint64) << 32
        span_keys = (
            np.repeat(key_prefixes, sizes)
            | qgrams[concat_ranges(start + _MARGIN, sizes)]
        )
        item_keys = (
            np.repeat(key_prefixes, counts)
            | self.item_grams[concat_ranges(self.gram_offsets[item_idx], counts)]
        )
        present = np.zeros(16 << len(span_keys).bit_length(), bool)
        present[hash_slots(span_keys * HASH_MULTIPLIER, len(present))] = True
        cumulative_missing = counts_to_offsets(
            ~present[hash_slots(item_keys * HASH_MULTIPLIER, len(present))]
        )
        return (
            np.diff(cumulative_missing[counts_to_offsets(counts)])
            <= self.budgets[item_idx]
        )


def _match_item_block(items: list[tuple], text: str, error_rate: float) -> Column:
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = BenchmarkMatcher(items, error_rate)
        arrow_type = pa.list_(
            pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
        )
        for texts in batches:
            yield pa.array(
                [
                    matches
                    for chunk in iter_text_chunks(texts)
                    for matches in matcher.matches(chunk)
                ],
                arrow_type,
            )

    return arrow_udf(match_batches, _MATCHES_SCHEMA)(readable(text))


def _select_benchmark_items(
    benchmark: DataFrame, item_key: str, item_text: str
) -> DataFrame:
    return (
        benchmark.select(col(item_key).cast("long"), readable(item_text))
        .toDF("item_id", "text")
        .distinct()
    )


def _iter_item_blocks(items: DataFrame, min_chars: int) -> Iterator[list[tuple]]:
    """Yield the items in blocks sized to fit in a task's memory. A typical benchmark fits in one block."""
    total_chars = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(
        total_chars
        / get_tuning_setting(items.sparkSession, "benchmarkBlockChars", 1 << 21)
    )
    for block_id in range(num_blocks):
        block = [
            tuple(row)
            for row in items.filter(
                hash_bucket(num_blocks, "item_id", "text") == block_id
            ).collect()
        ]
        if short_ids := [
            item_id
            for item_id, text in block
            if 0 < len(_normalize_text(text)) < min_chars
        ]:
            raise ValueError(
                f"Items {short_ids[:10]} would match by chance. Leave them out, or lower min_item_chars."
            )
        yield block


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.1,
    name: str = "matches",
    min_item_chars: int = 8,
) -> DataFrame:
    """Add a sorted array with the ``item_id`` and minimum edit ``distance`` of every item found anywhere in the text.

    Texts and items are case-folded and their whitespace is collapsed. An item is allowed ``error_rate`` edits per
    character, rounded down. Null or blank texts and items never match, an item without a key is reported with a null
    id, and items are deduplicated. Rows are matched independently, so duplicate rows get identical results. Any
    existing column called ``name`` is replaced. An empty benchmark matches nothing, and empty input returns no rows.

    Matching ignores word boundaries, so an item such as "No" would flag most of a corpus. Items shorter than
    ``min_item_chars`` therefore raise a ``ValueError``.

    A benchmark that fits in one block needs a single scan and no shuffle. Each additional block needs another scan,
    which stores only the matches, keyed by text digest. These are joined back to the documents in a single join.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and less than 1.")
    blocks = _iter_item_blocks(
        _select_benchmark_items(benchmark, item_key, item_text), min_item_chars
    )
    match_exprs = (_match_item_block(items, text, error_rate) for items in blocks)
    matches = next(match_exprs)
    digest = sha2(utf8(text), 256)
    join_key, hits_col = (
        unique_column_name(column, [*docs.columns, name])
        for column in ("digest", "found")
    )
    if hit_dfs := [
        checkpoint_to_parquet(
            docs.select(digest, explode(expr)).toDF(join_key, hits_col).distinct()
        )
        for expr in match_exprs
    ]:
        hits = checkpoint_to_parquet(
            reduce(DataFrame.union, hit_dfs)
            .groupBy(join_key)
            .agg(collect_list(hits_col).alias(hits_col))
        )
        docs, matches = docs.join(hits, digest == col(join_key), "left"), concat(
            matches, coalesce(hits_col, array())
        )
    return docs.withColumn(name, sort_array(array_distinct(matches))).drop(
        join_key, hits_col
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which ``with_benchmark_matches`` finds a benchmark item, preserving all columns."""
    name = unique_column_name("matches", docs.columns)
    return (
        with_benchmark_matches(docs, benchmark, name=name, **options)
        .filter(size(name) == 0)
        .drop(name)
    )


def drop_residual_contamination(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_chars: int = 50,
) -> DataFrame:
    """Drop cleaned rows that still contain ``min_chars`` consecutive characters of an item found in their original.

    The remaining fragment may be too short to be detected on its own. Rows from which the item was fully removed are
    kept, as are null and empty texts and rows whose key is null or has no original. Rows are checked independently
    and keep their columns. If a key has several originals, the items found in all of them are checked.
    """

    def has_fragment(cleaned: str, items: list[str]) -> bool:
        cleaned, items = _normalize_text(cleaned), map(_normalize_text, items)
        return any(
            item[i : i + min_chars] in cleaned
            for item in items
            for i in range(len(item) - min_chars + 1)
        )

    def flag_fragments(texts: pa.Array, item_lists: pa.Array) -> pa.Array:
        flags = (
            has_fragment(cleaned, items or [])
            for cleaned, items in zip(iter_texts(texts), item_lists.to_pylist())
        )
        return pa.array(flags, pa.bool_())

    join_key, items_col = (
        unique_column_name(name, docs.columns) for name in ("original", "held")
    )
    original_texts = originals.select(key, text).toDF("original", "text")
    items = _select_benchmark_items(benchmark, "item_id", "text")
    matches = with_benchmark_matches(original_texts, benchmark).select(
        "original", explode_outer("matches").alias("match")
    )
    leaked_items = matches.filter(isnotnull("match")).join(
        items, col("match.item_id").eqNullSafe(col("item_id"))
    )
    items_by_doc = checkpoint_to_parquet(
        leaked_items.groupBy("original")
        .agg(collect_set("text"))
        .toDF(join_key, items_col)
    )
    is_contaminated = arrow_udf(flag_fragments, "boolean")(
        readable(when(isnotnull(items_col), col(text))), items_col
    )
    return (
        docs.join(items_by_doc, col(key) == col(join_key), "left")
        .filter(~is_contaminated)
        .drop(join_key, items_col)
    )
