"""A HAT-trie (Askitis and Sinha, 2007) for counting phrases of word ids in batches.

Each node range-partitions the word ids at one position of the phrase. A range maps to a hash container or, if it is a
single very frequent word, to a child node for the next position. A container bursts (splits) when it exceeds its size
limit. Phrases are encoded as keys of zero-padded big-endian ids, so key order matches phrase order and traversing the
trie yields a sorted run.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millwright.llm.support import counts_to_offsets, run_starts

WORD_ID_DTYPE = np.dtype(">u4")


class Counts(NamedTuple):
    """Phrase keys and their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, phrases: np.ndarray, counts: np.ndarray) -> "Counts":
        """Build from a matrix of word ids with one phrase per row."""
        keys = np.ascontiguousarray(phrases, WORD_ID_DTYPE).view(
            key_dtype(phrases.shape[1])
        )
        return cls(keys.ravel(), counts)

    @classmethod
    def blank(cls, width: int, size: int = 0) -> "Counts":
        return cls(np.zeros(size, key_dtype(width)), np.zeros(size, np.int64))

    @classmethod
    def chained(cls, parts: Sequence["Counts"]) -> "Counts":
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def phrases(self) -> np.ndarray:
        return self.keys.view(WORD_ID_DTYPE).reshape(
            -1, self.keys.itemsize // WORD_ID_DTYPE.itemsize
        )

    def at(self, rows) -> "Counts":
        return Counts(self.keys[rows], self.counts[rows])

    def collapsed(self) -> "Counts":
        """Combine adjacent duplicate keys by summing their counts."""
        starts = np.flatnonzero(run_starts(self.keys))
        return Counts(self.keys[starts], np.add.reduceat(self.counts, starts))


def key_dtype(width: int) -> np.dtype:
    """Return the key dtype for phrases of up to ``width`` words."""
    return np.dtype(f"S{width * WORD_ID_DTYPE.itemsize}")


def hash_phrases(phrases: np.ndarray) -> np.ndarray:
    """Return a well-distributed, non-negative hash for each row of word ids."""
    hashes = np.zeros(len(phrases), np.uint64)
    for words in phrases.T:
        hashes = (hashes ^ words) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return (hashes >> 1).view(np.int64)


def merge_runs(runs: Sequence[Counts]) -> Counts:
    """Merge sorted runs into one, summing counts per key. NumPy's stable sort detects and merges presorted runs."""
    combined = Counts.chained(runs)
    return combined.at(np.argsort(combined.keys, kind="stable")).collapsed()


class HashContainer:
    """Open-addressing hash table that maps a phrase suffix to its count. A count of zero marks a free slot."""

    def __init__(self, width: int):
        self.width = width
        self.slots = Counts.blank(width)
        self.size = 0

    def add(self, new: Counts) -> None:
        if 2 * (self.size + len(new.keys)) > len(self.slots.keys):
            new = Counts.chained([self.emptied(), new])
            self.slots = Counts.blank(self.width, 1 << (2 * len(new.keys)).bit_length())
        keys, counts = self.slots
        slot, step = hash_phrases(new.phrases), 0
        while len(slot):
            slot = (slot + step) & (len(keys) - 1)
            step = step + 1
            is_free = counts[slot] == 0
            keys[slot[is_free]] = new.keys[is_free]
            is_match = keys[slot] == new.keys
            np.add.at(counts, slot[is_match], new.counts[is_match])
            collisions = np.flatnonzero(~is_match)
            new, slot = new.at(collisions), slot[collisions]
        self.size = np.count_nonzero(counts)

    def emptied(self) -> Counts:
        entries = self.slots.at(np.flatnonzero(self.slots.counts))
        self.slots, self.size = Counts.blank(self.width), 0
        return entries

    def spill(self) -> Counts:
        entries = self.emptied()
        return entries.at(np.argsort(entries.keys))


class HatTrie:
    """Counts phrases of up to ``width`` words, with at most ``container_keys`` distinct phrases per container."""

    def __init__(self, width: int, container_keys: int = 1 << 15):
        self.width = width
        self.container_keys = container_keys
        self.first_words: list[int] = [0]
        self.children: list[HashContainer | HatTrie] = [HashContainer(width)]

    @property
    def size(self) -> int:
        """The number of distinct phrases stored."""
        return sum(child.size for child in self.children)

    def add(self, new: Counts) -> None:
        """Add a batch of phrase counts, which may contain duplicate phrases."""
        child_idx = np.searchsorted(self.first_words, new.phrases[:, 0], "right") - 1
        new = new.at(
            np.argsort(
                child_idx.astype(np.min_scalar_type(len(self.children))), kind="stable"
            )
        )
        sizes = np.bincount(child_idx)
        offsets = counts_to_offsets(sizes)
        # Iterate in reverse so that a burst does not shift the indices of unprocessed children.
        for i in np.flatnonzero(sizes)[::-1]:
            child = self.children[i]
            batch = new.at(slice(offsets[i], offsets[i + 1]))
            if isinstance(child, HatTrie):
                child.add(Counts.of(batch.phrases[:, 1:], batch.counts))
                continue
            child.add(batch)
            if child.size > self.container_keys:
                self._burst(i)

    def spill(self, keep: int = 0) -> Counts:
        """Drain the largest subtrees until at most ``keep`` phrases remain, returning their entries as a sorted run.

        The nodes are retained to avoid the cost of repeating the bursts.
        """
        sizes = np.array([child.size for child in self.children])
        by_size = np.argsort(sizes, kind="stable")
        runs = [Counts.blank(self.width)]
        for i in np.sort(by_size[np.cumsum(sizes[by_size]) > keep]):
            run = self.children[i].spill()
            if isinstance(self.children[i], HatTrie):
                run = Counts.of(
                    np.insert(run.phrases, 0, self.first_words[i], axis=1), run.counts
                )
            runs.append(run)
        return Counts.chained(runs)

    def _burst(self, i: int) -> None:
        """Split a container at its median leading word, which gets its own node if it starts over half the phrases."""
        entries = self.children[i].emptied()
        leading_words = np.sort(entries.phrases[:, 0].astype(np.int64))
        pivot = int(leading_words[len(leading_words) // 2])
        new_children = {
            self.first_words[i]: HashContainer(self.width),
            pivot: HashContainer(self.width),
        }
        if 2 * np.count_nonzero(leading_words == pivot) > len(leading_words):
            new_children[pivot] = HatTrie(self.width - 1, self.container_keys)
            if pivot + 1 not in self.first_words[i + 1 : i + 2]:
                new_children[pivot + 1] = HashContainer(self.width)
        self.first_words[i : i + 1], self.children[i : i + 1] = (
            new_children,
            new_children.values(),
        )
        self.add(entries)
