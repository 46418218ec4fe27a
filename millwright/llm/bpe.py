"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

A regex pre-tokenizes texts into pieces. The distinct pieces in each chunk of text are bucketed by length into padded
matrices, one piece per row. In each iteration, every row merges its leftmost lowest-rank pair and is compacted; rows
with no remaining merges are removed from the matrix. Subsequent merges of the same rank further right are applied in
the same iteration, so a piece of any length needs about as many iterations as it has distinct merges.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from millwright.columns import ColumnLike
from millwright.llm.support import (
    counts_to_offsets,
    iter_text_chunks,
    concat_ranges,
    readable,
    run_starts,
)

# The pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and digits added after Unicode 16. Published tokenizers treat them as unassigned when
# splitting text, whereas the regex package follows the latest Unicode version.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
    1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_PADDED_WIDTHS = (4, 6, 8, 12, 16, 24, *[1 << exponent for exponent in range(5, 32)])
_PADDING = -1
_NO_RANK = np.iinfo(np.int32).max
_TOKEN_IDS_PER_BATCH = 1 << 20


class MergeRankTable:
    """Open-addressing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self.bits = (3 * len(pairs) + 1).bit_length()
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.ranks = np.full(1 << self.bits, _NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            insert_idx = np.unique(slots, return_index=True)[1]
            insert_idx = insert_idx[self.ranks[slots[insert_idx]] == _NO_RANK]
            self.keys[slots[insert_idx]], self.ranks[slots[insert_idx]] = (
                keys[insert_idx],
                merged[insert_idx],
            )
            keys, merged, slots = (
                np.delete(array, insert_idx)
                for array in (keys, merged, self._next(slots))
            )

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).view(np.uint64)
        return keys, (keys * np.uint64(0x9E3779B97F4A7C15) >> 64 - self.bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_RANK`` if it does not form a token or includes padding."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        ranks = self.ranks[slots]
        collisions = np.flatnonzero((ranks != _NO_RANK) & (self.keys[slots] != keys))
        while len(collisions):
            slots[collisions] = probe_slots = self._next(slots[collisions])
            ranks[collisions] = self.ranks[probe_slots]
            collisions = collisions[
                (ranks[collisions] != _NO_RANK)
                & (self.keys[probe_slots] != keys[collisions])
            ]
        return ranks.reshape(left.shape)


class BytePairCodec:
    """Encodes texts to token ids and back. A token's id is its rank, and the vocabulary must cover all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = MergeRankTable(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def encode(self, text: ColumnLike) -> Column:
        """Encode text to token ids without truncation or special tokens. Null and empty texts give an empty array.

        Ties in rank are broken by merging the leftmost pair first. The result depends only on the text column, so
        duplicate rows get identical ids, other columns are ignored, and an empty DataFrame is supported.
        """

        def encode_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.encode_texts(chunk) for chunk in iter_text_chunks(texts)]
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that uses the ids.
        return arrow_udf(encode_batch, "array<int>").asNondeterministic()(
            readable(text)
        )

    def decode(self, ids: ColumnLike) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            step = max(
                len(id_lists) * _TOKEN_IDS_PER_BATCH // max(len(id_lists.flatten()), 1),
                1,
            )
            return pa.concat_arrays(
                [
                    self.decode_lists(id_lists[i : i + step])
                    for i in range(0, len(id_lists), step)
                ]
            )

        return arrow_udf(decode_batch, "binary")(ids)

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        """Encode a batch of texts to token ids, encoding each distinct piece only once."""
        pieces = pa.array(self._split(texts), pa.list_(pa.binary()))
        dict_encoded = pieces.flatten().dictionary_encode()
        ids, counts = self._encode_pieces(dict_encoded.dictionary.to_pylist())
        indices = dict_encoded.indices.to_numpy()
        offsets = counts_to_offsets(counts[indices])[pieces.offsets.to_numpy()]
        return pa.ListArray.from_arrays(
            offsets,
            ids[concat_ranges(counts_to_offsets(counts)[indices], counts[indices])],
        )

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    def _split(self, texts: list[str]) -> list[list[str]]:
        split = regex.compile(self.pattern).findall
        newer_re = (
            "["
            + regex.sub(r"\s*(\w+)\s*", lambda m: chr(int(m[1], 16)), _NEWER_CHARACTERS)
            + "]"
        )

        def split_masked(text: str) -> list[str]:
            return [
                text[slice(*m.span())]
                for m in regex.finditer(
                    self.pattern, regex.sub(newer_re, "\uffff", text)
                )
            ]

        needs_mask = pc.match_substring_regex(
            pa.array(texts, pa.string()), newer_re
        ).to_pylist()
        return [
            split_masked(text) if masked else split(text)
            for text, masked in zip(texts, needs_mask)
        ]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per piece. Pieces in the vocabulary skip merging."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        vocab_ids = np.array(
            [self.ranks.get(piece, _PADDING) for piece in pieces], np.int32
        )
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = counts_to_offsets(sizes)
        buckets = np.where(
            vocab_ids == _PADDING, np.searchsorted(_PADDED_WIDTHS, sizes), -1
        )
        results = [(np.flatnonzero(buckets < 0), vocab_ids[buckets < 0])]
        for bucket in np.unique(buckets[buckets >= 0]):
            rows = np.flatnonzero(buckets == bucket)
            results += self._merge_rows(
                rows,
                _pad_sequences(
                    symbols[concat_ranges(starts[rows], sizes[rows])],
                    sizes[rows],
                    _PADDING,
                ),
            )
        piece_indices, ids = map(np.concatenate, zip(*results))
        return ids[np.argsort(piece_indices, kind="stable")], np.bincount(
            piece_indices, minlength=len(pieces)
        )

    def _merge_rows(
        self, rows: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and final token ids. The last column is padding, so every id has a right neighbour."""
        ranks = self.pairs.lookup(matrix, np.roll(matrix, -1, axis=1))
        while True:
            min_ranks = ranks.min(1)
            active = min_ranks != _NO_RANK
            if not active.all():
                finished = matrix[~active]
                yield np.repeat(rows[~active], (finished != _PADDING).sum(1)), finished[
                    finished != _PADDING
                ]
                rows, matrix, ranks, min_ranks = (
                    values[active] for values in (rows, matrix, ranks, min_ranks)
                )
            if not len(rows):
                return
            self._merge_lowest(matrix, ranks, min_ranks)
            is_token = matrix != _PADDING
            sizes = np.count_nonzero(is_token, axis=1)
            matrix, ranks = _pad_sequences(
                matrix[is_token], sizes, _PADDING
            ), _pad_sequences(ranks[is_token], sizes, _NO_RANK)

    def _merge_lowest(
        self, matrix: np.ndarray, ranks: np.ndarray, min_ranks: np.ndarray
    ) -> None:
        """Merge each row's lowest-rank pairs in place, left to right, until a merge creates a lower-rank pair.

        Vacated cells are set to padding; rows are not compacted.
        """
        positions = np.flatnonzero(ranks == min_ranks[:, None])
        ids = matrix.ravel()
        pair_ranks = ranks.ravel()
        overlap_starts = np.maximum.accumulate(
            positions * run_starts(positions - np.arange(len(positions)))
        )
        positions = positions[(positions - overlap_starts) % 2 == 0]
        merged = pair_ranks[positions]
        follows_merge = np.diff(positions, prepend=-3) == 2
        left_ranks = self.pairs.lookup(
            np.where(follows_merge, merged, ids[positions - 1]), merged
        )
        right_ranks = self.pairs.lookup(merged, ids[positions + 2])
        num_lower_ranks = counts_to_offsets(
            np.minimum(left_ranks, right_ranks) < merged
        )[:-1]
        can_merge = num_lower_ranks == np.maximum.accumulate(
            num_lower_ranks * run_starts(positions // matrix.shape[1])
        )
        positions = positions[can_merge]
        ids[positions], ids[positions + 1], pair_ranks[positions] = (
            merged[can_merge],
            _PADDING,
            right_ranks[can_merge],
        )
        pair_ranks[positions - 1 - follows_merge[can_merge]] = left_ranks[can_merge]


def _pad_sequences(values: np.ndarray, sizes: np.ndarray, padding: int) -> np.ndarray:
    """Convert concatenated sequences to a right-padded matrix with at least one padding cell per row."""
    matrix = np.full((len(sizes), sizes.max() + 1), padding, np.int32)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
