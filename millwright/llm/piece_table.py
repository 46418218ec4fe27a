"""Multi-pattern search for short strings using rolling hashes (Karp and Rabin, 1987).

An automaton follows a pointer for every character and slows down once it no longer fits in the CPU caches. Here each
text position costs one lookup in a flag table per distinct piece length, regardless of the number of pieces.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from millwright.llm.support import code_points, counts_to_offsets, concat_ranges

MAX_PIECE_LENGTH = 16
# The golden ratio's fractional part in 64 bits: an odd multiplier that spreads values evenly over the high bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_POSITIONS_PER_BATCH = 1 << 15
_FLAGS_PER_PIECE = 16


def _modular_powers(base: int) -> np.ndarray:
    """Return successive powers of ``base`` modulo 2**64, starting at exponent 0."""
    return np.uint64(base) ** np.arange(
        _POSITIONS_PER_BATCH + MAX_PIECE_LENGTH, dtype=np.uint64
    )


class PieceTable:
    """A hash table of search strings (pieces) of 1 to ``MAX_PIECE_LENGTH`` characters, with ids in input order."""

    def __init__(self, pieces: Sequence[str]):
        self.sizes = np.array([len(piece) for piece in pieces], np.int64)
        self.lengths = np.unique(self.sizes).tolist()
        if not all(0 < length <= MAX_PIECE_LENGTH for length in self.lengths):
            raise ValueError(
                f"A piece must have from 1 to {MAX_PIECE_LENGTH} characters."
            )
        self.powers = _modular_powers(HASH_MULTIPLIER)[1:]
        self.inverses = _modular_powers(pow(HASH_MULTIPLIER, -1, 1 << 64))
        self.characters, self.starts = (
            code_points("".join(pieces)),
            counts_to_offsets(self.sizes)[:-1],
        )
        positions = concat_ranges(np.zeros_like(self.sizes), self.sizes)
        hashes = np.add.reduceat(self.characters * self.powers[positions], self.starts)
        self.order = np.argsort(hashes)
        self.prints = hashes[self.order]

        num_slots = 2 << len(pieces).bit_length()
        self.flags = np.zeros(num_slots // 2 * _FLAGS_PER_PIECE, bool)
        self.flags[hash_slots(hashes, len(self.flags))] = True
        self.offsets = counts_to_offsets(
            np.bincount(hash_slots(hashes, num_slots), minlength=num_slots)
        ).astype(np.int32)

    def hits(self, characters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (inclusive end positions, piece ids) for all matches in code points, including overlaps."""
        for start in range(0, len(characters), _POSITIONS_PER_BATCH):
            chunk = characters[
                start : start + _POSITIONS_PER_BATCH + MAX_PIECE_LENGTH - 1
            ]
            prefix_sums = np.append(
                np.uint64(0), np.cumsum(chunk * self.powers[: len(chunk)])
            )
            for length in self.lengths:
                num_windows = max(min(len(chunk) - length + 1, _POSITIONS_PER_BATCH), 0)
                positions, piece_ids = self._with_prints(
                    (prefix_sums[length:][:num_windows] - prefix_sums[:num_windows])
                    * self.inverses[:num_windows]
                )
                is_match = self.sizes[piece_ids] == length
                piece_starts = self.starts[piece_ids]
                for offset in range(length):
                    is_match &= chunk[positions + offset] == self.characters.take(
                        piece_starts + offset, mode="clip"
                    )
                yield start + positions[is_match] + length - 1, piece_ids[is_match]

    def _with_prints(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and piece ids of all hash matches."""
        candidates = np.flatnonzero(
            self.flags.take(hash_slots(hashes, len(self.flags)))
        )
        slots = hash_slots(hashes[candidates], len(self.offsets) - 1)
        starts = self.offsets[slots]
        counts = self.offsets[slots + 1] - self.offsets[slots]
        positions = np.repeat(candidates, counts)
        entry_indices = concat_ranges(starts, counts)
        is_match = self.prints[entry_indices] == hashes[positions]
        return positions[is_match], self.order[entry_indices[is_match]]


def hash_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map hashes to table slots using their high bits. ``num_slots`` must be a power of two."""
    return (hashes >> np.uint64(65 - num_slots.bit_length())).view(np.int64)
