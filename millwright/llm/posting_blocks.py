"""A single inverted index segment, with posting lists clustered into blocks that each have a summary vector.

Blocking follows Bruch et al. (2024), but without static pruning, so search is exact. Term IDs are assigned in
descending order of document frequency, and a query traverses its posting lists starting from the rarest term. A
document is retrieved through the rarest query term it contains, so a block summary only needs the maximum impacts of
its own term and of more frequent terms. These are quantized to bytes, rounding up. A posting list too short to split
forms a single block with no summary and is scored directly.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from millwright.llm.support import counts_to_offsets, concat_ranges, run_starts
from millwright.llm.words import (
    Words,
    decompress_array,
    to_single_row_list,
    compress_array,
)

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SEGMENT_DOCUMENTS = 4096
SEGMENT_SCHEMA = """
    ids array<long>, terms array<binary>, holders array<long>,
    norms binary, rows binary, frequencies binary, blocks binary, summaries binary"""

_ARRAY_DTYPES = {
    "norms": np.int64,
    "rows": np.uint16,
    "frequencies": np.uint32,
    "blocks": np.uint16,
    "summaries": np.uint8,
}
_MAX_BLOCKED_LISTS = 4096
_SKETCH_SIZE = 32
_QUANTIZATION_STEP = 1_000_000 // 255 + 1


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 in integer arithmetic: ``saturation`` is k1 scaled by 10 and ``length_percent`` is b scaled by 100."""

    documents: int
    terms: int
    saturation: int
    length_percent: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return the norm for each document length: the term frequency giving half the maximum impact, times 1000."""
        b_percent = self.length_percent
        percents = [
            100 - b_percent + b_percent * length * self.documents // self.terms
            for length in lengths.tolist()
        ]
        return self.saturation * np.array(percents, np.int64)


def _compute_impacts(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute the BM25 impact of each posting, in millionths of the term weight."""
    frequencies = frequencies.astype(np.int64)
    return 1_000_000_000 * frequencies // (1000 * frequencies + norms)


def _compute_sketches(
    quantized_impacts: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Randomly project IDF-weighted term vectors to unit vectors whose dot products approximate cosine similarity."""
    idf = np.log((len(quantized_impacts) + 1) / doc_freqs)[:, None]
    projection = (
        np.random.default_rng(0).standard_normal((len(doc_freqs), _SKETCH_SIZE)) * idf
    ).astype(np.float32)
    sketches = np.vstack(
        [chunk @ projection for chunk in np.array_split(quantized_impacts, 8)]
    )
    return sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)


def cluster(sketches: np.ndarray, num_clusters: int) -> np.ndarray:
    """Assign each document to the nearest of ``num_clusters`` representatives and return contiguous block IDs."""
    representatives = sketches[np.arange(num_clusters) * len(sketches) // num_clusters]
    nearest = (sketches @ representatives.T).argmax(1)
    return (np.cumsum(np.bincount(nearest) > 0) - 1)[nearest]


def _build_postings(
    words: Words,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms (most frequent first), their document frequencies, and their postings' rows and frequencies."""
    terms, keys = words.coded()
    num_docs = len(words.per_text)
    keys *= num_docs
    keys += np.repeat(np.arange(num_docs, dtype=np.uint16), words.per_text)
    keys.sort()
    starts = np.flatnonzero(run_starts(keys))
    frequencies = np.diff(starts, append=len(keys))
    keys = keys[starts]
    doc_freqs = np.bincount(keys // num_docs)
    term_order = np.argsort(-doc_freqs, kind="stable")
    posting_order = concat_ranges(
        counts_to_offsets(doc_freqs)[term_order], doc_freqs[term_order]
    )
    return (
        terms.take(term_order),
        doc_freqs[term_order],
        keys[posting_order] % num_docs,
        frequencies[posting_order],
    )


def _build_posting_blocks(
    rows: np.ndarray,
    impacts: np.ndarray,
    doc_freqs: np.ndarray,
    num_docs: int,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the most frequent terms' postings, returning each posting's block ID and the concatenated summaries."""
    quantized = np.zeros((num_docs, len(doc_freqs)), np.uint8)
    offsets = counts_to_offsets(doc_freqs)
    quantized[rows, np.repeat(np.arange(len(doc_freqs)), doc_freqs)] = (
        impacts + _QUANTIZATION_STEP - 1
    ) // _QUANTIZATION_STEP
    sketches = _compute_sketches(quantized, doc_freqs)
    blocks = np.zeros(len(rows), np.uint16)
    summaries = bytearray()
    for term, (start, stop) in enumerate(pairwise(offsets)):
        term_rows = rows[start:stop]
        blocks[start:stop] = block_ids = cluster(
            sketches[term_rows], -(-len(term_rows) // block_size)
        )
        vectors = quantized[term_rows[np.argsort(block_ids)], : term + 1]
        for block_start, block_end in pairwise(
            counts_to_offsets(np.bincount(block_ids)).tolist()
        ):
            summaries += vectors[block_start:block_end].max(0).data
    return blocks, np.frombuffer(summaries, np.uint8)


def build_segment(
    ids: pa.Array, words: Words, scorer: BM25Scorer, block_size: int
) -> pa.RecordBatch:
    """Build a serialized segment from up to ``SEGMENT_DOCUMENTS`` documents. At least one must contain a term."""
    terms, doc_freqs, rows, frequencies = _build_postings(words)
    norms = scorer.norms(words.per_text)
    blocked_doc_freqs = doc_freqs[doc_freqs > block_size][:_MAX_BLOCKED_LISTS]
    head = rows[: blocked_doc_freqs.sum()]
    block_arrays = _build_posting_blocks(
        head,
        _compute_impacts(frequencies[: len(head)], norms[head]),
        blocked_doc_freqs,
        len(ids),
        block_size,
    )
    arrays = norms, rows, frequencies, *block_arrays
    binary_cols = {
        name: [compress_array(values, dtype)]
        for (name, dtype), values in zip(_ARRAY_DTYPES.items(), arrays)
    }
    list_cols = {"ids": ids, "terms": terms, "holders": doc_freqs}
    return pa.record_batch(
        {name: to_single_row_list(values) for name, values in list_cols.items()}
        | binary_cols
    )


class TopKCollector:
    """Tracks a query's top ``k`` documents as a matrix with one (score, ID is null, ID) column per document."""

    def __init__(self, k: int):
        self.k = k
        self.held = np.zeros((3, 0), np.int64)
        self.floor = 1

    def offer(self, scores: np.ndarray, doc_keys: np.ndarray) -> None:
        """Merge scored documents into the top ``k`` and update ``floor``, the minimum competitive score."""
        is_competitive = scores >= self.floor
        if is_competitive.any():
            candidates = np.hstack(
                [self.held, np.vstack([scores, doc_keys])[:, is_competitive]]
            )
            self.held = candidates[
                :, np.lexsort((candidates[2], candidates[1], -candidates[0]))[: self.k]
            ]
            self.floor = int(self.held[0, -1]) if self.held.shape[1] == self.k else 1


class Segment:
    """A deserialized, searchable segment. Tracks the number of blocks ``visited`` and ``skipped``."""

    def __init__(self, stored: pa.RecordBatch):
        ids, self.terms, doc_freqs = (
            stored[name][0].values for name in ("ids", "terms", "holders")
        )
        arrays = (
            decompress_array(stored[name][0].as_py(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        )
        norms, self.rows, frequencies, self.blocks, summaries = arrays
        self.names = np.vstack(
            [ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()]
        )
        self.size = len(ids)
        self.holders = doc_freqs.to_numpy()
        self.offsets = counts_to_offsets(self.holders)
        self.cells = (
            np.repeat(np.arange(len(doc_freqs)) * self.size, self.holders) + self.rows
        )
        self.impacts = _compute_impacts(frequencies, norms[self.rows])
        self.peaks = np.maximum.reduceat(self.impacts, self.offsets[:-1])
        block_counts = (
            np.maximum.reduceat(
                self.blocks, self.offsets[self.offsets < len(self.blocks)]
            ).astype(np.int64)
            + 1
        )
        term_summaries = np.split(
            summaries, np.cumsum(block_counts * np.arange(1, len(block_counts) + 1))
        )
        self.summaries = [
            flat.reshape(count, -1) for flat, count in zip(term_summaries, block_counts)
        ]
        self.visited = self.skipped = 0

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> None:
        """Pass every competitive document to ``collector``. The query's ``term_ids`` must be in ascending order."""
        unscored = np.ones(self.size, bool)

        def score_rows(rows: np.ndarray) -> None:
            rows = rows[unscored[rows]]
            unscored[rows] = False
            keys = term_ids[:, None] * self.size + rows
            indices = np.minimum(np.searchsorted(self.cells, keys), len(self.cells) - 1)
            collector.offer(
                weights @ (self.impacts[indices] * (self.cells[indices] == keys)),
                self.names[:, rows],
            )

        # Segment-wide maximum impacts bound the scores of all blocks of a term and of more frequent terms.
        upper_bounds = np.cumsum(weights * self.peaks[term_ids])
        num_blocked = np.searchsorted(term_ids, len(self.summaries))
        unblocked_terms = term_ids[num_blocked:][
            upper_bounds[num_blocked:] >= collector.floor
        ]
        score_rows(
            np.unique(
                self.rows[
                    concat_ranges(
                        self.offsets[unblocked_terms], self.holders[unblocked_terms]
                    )
                ]
            )
        )
        for i in reversed(range(num_blocked)):
            if upper_bounds[i] < collector.floor:
                return
            is_competitive = (
                self.summaries[term_ids[i]][:, term_ids[: i + 1]]
                @ weights[: i + 1]
                * _QUANTIZATION_STEP
                >= collector.floor
            )
            visited = np.count_nonzero(is_competitive)
            self.visited, self.skipped = (
                self.visited + visited,
                self.skipped + len(is_competitive) - visited,
            )
            if visited:
                postings = slice(*self.offsets[term_ids[i] : term_ids[i] + 2])
                score_rows(self.rows[postings][is_competitive[self.blocks[postings]]])
