"""Sparse suffix arrays for finding all duplicate fixed-length windows, and a leveled index built from them.

Each window selects one of its suffixes as its anchor, based only on its own bytes (a mod-minimizer: Groot Koerkamp and
Pibiri, 2024). Identical windows therefore select the same anchor offset, and adjacent windows usually share an anchor,
so only anchors are indexed: one suffix in fifteen for 50-byte windows. An entry stores all the bytes that its windows
cover before and after the anchor, so entries can be compared on any executor without the source text.

A suffix array is a NumPy array of fixed-width entries in lexicographic order. Spans are rows of (document, version,
start, end).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from millwright.llm.support import counts_to_offsets, concat_ranges, run_starts

_SLICE_WINDOWS = 1 << 15
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixEntryLayout:
    """Binary layout of, and operations on, suffix array entries for windows of ``length`` bytes.

    A window starts up to ``reach`` bytes before its anchor; that distance is its anchor offset. An entry represents
    the windows with offsets from ``near`` to ``far``, which all contain its key, the first ``depth`` bytes of the
    suffix. In periodic text, an entry also represents its duplicates in the following ``extra`` bytes.
    """

    def __init__(self, length: int):
        if not 1 <= length <= 500:
            raise ValueError("The length of a repeat must be between 1 and 500 bytes.")
        self.length = length
        self.gram = min(length, 7 + length % 2)
        self.reach = max((length - self.gram + 1) // 2, 1) - 1
        self.depth = length - self.reach
        self.text_bytes = length + self.reach
        self.fields = np.dtype(
            [
                ("suffix", "u1", (length,)),
                ("before", "u1", (self.reach,)),
                ("near", "u1"),
                ("far", "u1"),
                ("document", "<i8"),
                ("version", "<u4"),
                ("anchor", "<u4"),
                ("extra", "<u2"),
                ("matched", "?"),
            ]
        )
        self.entry = np.dtype(f"S{self.fields.itemsize}")

    def entries(
        self, documents: Iterable[tuple[int, int, bytes]]
    ) -> Iterator[np.ndarray]:
        """Yield unsorted chunks of entries for documents given as (id, version, text) tuples."""
        slices, buffered_bytes = [], 0
        for doc_id, version, text in documents:
            for start in range(0, len(text) - self.length + 1, _SLICE_WINDOWS):
                slices.append(
                    (
                        doc_id,
                        version,
                        start,
                        text[start : start + _SLICE_WINDOWS + self.length - 1],
                    )
                )
                buffered_bytes += len(slices[-1][-1])
                if buffered_bytes >= _SLICE_WINDOWS:
                    yield self._sliced_entries(*zip(*slices))
                    slices, buffered_bytes = [], 0
        if slices:
            yield self._sliced_entries(*zip(*slices))

    def _anchors(self, padded: bytes, num_windows: int) -> np.ndarray:
        """Return each window's anchor: the position of its minimum-hash n-gram, wrapped into its first half."""
        grams_per_window = self.length - self.gram + 1
        grams = np.ndarray(
            num_windows + grams_per_window - 1, "<u8", padded, self.reach, (1,)
        )
        positions = np.arange(len(grams), dtype=np.uint32)
        min_hashes = (
            grams & np.uint64((1 << 8 * self.gram) - 1)
        ) * _HASH_MULTIPLIER >> _POSITION_BITS << _POSITION_BITS | positions
        covered = 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        min_positions = min_hashes.astype(np.uint32) & ((1 << _POSITION_BITS) - 1)
        return min_positions - (
            min_positions - positions[:num_windows] > self.reach
        ) * np.uint32(self.reach + 1)

    def _sliced_entries(
        self, doc_ids: tuple, versions: tuple, starts: tuple, texts: tuple
    ) -> np.ndarray:
        slice_offsets = counts_to_offsets([len(text) for text in texts])
        padded = b"".join([bytes(self.reach), *texts, bytes(self.length + 8)])
        num_windows = slice_offsets[-1] - self.length + 1
        anchors = self._anchors(padded, num_windows)
        window_stops = slice_offsets[1:] - self.length + 1
        is_boundary = np.append(run_starts(anchors), True)
        is_boundary[slice_offsets[:-1]] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        slice_idx = np.searchsorted(slice_offsets, boundaries[:-1], "right") - 1
        in_slice = boundaries[:-1] < window_stops[slice_idx]
        first = boundaries[:-1][in_slice]
        last = boundaries[1:][in_slice] - 1
        slice_idx = slice_idx[in_slice]
        anchor = anchors[first].astype(np.int64)
        contexts = sliding_window_view(
            np.frombuffer(padded, np.uint8), self.text_bytes
        )[anchor]
        entries = self._framed(contexts, anchor - last, anchor - first)
        fields = entries.view(self.fields)
        fields["document"], fields["version"] = (
            np.array(doc_ids)[slice_idx],
            np.array(versions)[slice_idx],
        )
        fields["anchor"] = anchor + (np.array(starts) - slice_offsets[:-1])[slice_idx]
        run_idx = np.flatnonzero(
            run_starts(self._contents(entries)) | run_starts(slice_idx)
        )
        fields["extra"][run_idx] = (
            anchor[np.append(run_idx[1:], len(anchor)) - 1] - anchor[run_idx]
        )
        return entries[run_idx]

    def _framed(
        self, contexts: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Build entries from the bytes around each anchor, zeroing the bytes outside the entry's windows."""
        entries = np.zeros(len(contexts), self.entry)
        fields = entries.view(self.fields)
        offsets = np.arange(self.reach + 1)[:, None]
        fields["suffix"] = (
            contexts[:, self.reach :]
            * (np.arange(self.length) < self.length - offsets)[near]
        )
        fields["before"] = (
            contexts[:, : self.reach]
            * (np.arange(self.reach) >= self.reach - offsets)[far]
        )
        fields["near"], fields["far"] = near, far
        return entries

    def _bytes(self, entries: np.ndarray) -> np.ndarray:
        return entries.view(np.uint8).reshape(len(entries), self.entry.itemsize)

    def _leading(self, entries: np.ndarray, size: int) -> np.ndarray:
        return entries.view(
            {
                "names": ["head"],
                "formats": [f"S{size}"],
                "itemsize": self.entry.itemsize,
            }
        )["head"]

    def _contents(self, entries: np.ndarray) -> np.ndarray:
        return self._leading(entries, self.text_bytes + 2)

    def _windows(
        self, fields: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of entries with a window at this anchor offset, and the bytes of those windows."""
        rows = np.flatnonzero((fields["near"] <= offset) & (offset <= fields["far"]))
        parts = (
            fields["before"][rows, self.reach - offset :],
            fields["suffix"][rows, : self.length - offset],
        )
        return rows, np.hstack(parts)

    def _spans(
        self, fields: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Return one span per entry for its windows at offsets ``near`` to ``far``, which all overlap on the key."""
        anchor = fields["anchor"].astype(np.int64)
        end = anchor - near + self.length + fields["extra"]
        return np.column_stack(
            [fields["document"], fields["version"], anchor - far, end]
        )

    def hashes(self, entries: np.ndarray, size: int) -> np.ndarray:
        """Return a non-negative hash of the first ``size`` bytes of each entry, used only for partitioning."""
        words = np.ascontiguousarray(
            self._leading(entries, size), f"S{-(-size // 8) * 8}"
        )
        hash_values = np.zeros(len(entries), np.uint64)
        for word in words.view("<u8").reshape(len(entries), words.itemsize // 8).T:
            hash_values = (hash_values ^ word) * _HASH_MULTIPLIER
            hash_values ^= hash_values >> 32
        return (hash_values >> 1).view(np.int64)

    def single_windows(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        """Explode entries into one entry per window, anchored at its first byte, and yield them in chunks."""
        for offset in range(self.reach + 1):
            rows, windows = self._windows(entries.view(self.fields), offset)
            window_entries = entries[rows]
            fields = window_entries.view(self.fields)
            fields["suffix"], fields["before"], fields["near"], fields["far"] = (
                windows,
                0,
                0,
                0,
            )
            fields["anchor"] -= offset
            yield window_entries

    def suffix_array(self, chunks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sort and deduplicate entries, keeping the lowest document id. Return the array and the duplicate spans.

        Entries from duplicate input rows count once. The sort merges existing sorted runs, so chunks that are already
        suffix arrays merge in linear time. ``chunks`` is cleared in place to free memory early.
        """
        entries = np.concatenate(chunks)
        chunks.clear()
        entries = entries[np.argsort(entries, kind="stable")]
        is_duplicate = _has_smaller_document(
            self._contents(entries), entries.view(self.fields)["document"]
        )
        is_run_start = run_starts(entries)
        duplicates = entries[is_duplicate & is_run_start].view(self.fields)
        return entries[~is_duplicate & is_run_start], self._spans(
            duplicates, duplicates["near"], duplicates["far"]
        )

    def mark_neighbors(self, array: np.ndarray) -> None:
        """Set ``matched`` on entries that share a key with another entry in the same suffix array."""
        duplicate_idx = np.flatnonzero(~run_starts(self._leading(array, self.depth)))
        matched = array.view(self.fields)["matched"]
        matched[duplicate_idx] = matched[duplicate_idx - 1] = True

    def merge_scan(self, batch: np.ndarray, level: np.ndarray) -> None:
        """Set ``matched`` on entries whose key occurs in both suffix arrays.

        Batch keys are looked up in order by binary search, which avoids a full scan of a large level.
        """
        keys = self._leading(batch, self.depth)
        bounds = keys.astype(self.entry)
        starts = np.searchsorted(level, bounds)
        hits = np.flatnonzero(
            self._leading(level, self.depth)[np.minimum(starts, len(level) - 1)] == keys
        )
        batch.view(self.fields)["matched"][hits] = True
        hits = hits[run_starts(starts[hits])]
        bounds = bounds[hits]
        self._bytes(bounds)[:, self.depth :] = 0xFF
        stops = np.searchsorted(level, bounds, "right")
        level.view(self.fields)["matched"][
            concat_ranges(starts[hits], stops - starts[hits])
        ] = True

    def take_marked(self, array: np.ndarray) -> np.ndarray:
        """Return the matched entries and reset their ``matched`` flags in ``array``."""
        matched = array.view(self.fields)["matched"]
        matched_entries = array[matched]
        matched[:] = False
        return matched_entries

    def repeated_windows(self, matched_entries: np.ndarray) -> np.ndarray:
        """Return the spans of windows that also occur in a lower-id document, given entries with matching keys.

        Identical windows have the same anchor offset, so one sort per offset avoids pairwise comparison.
        """
        fields = matched_entries.view(self.fields)
        near = np.full(len(matched_entries), self.reach)
        far = np.full(len(matched_entries), -1)
        for offset in range(self.reach + 1):
            rows, windows = self._windows(fields, offset)
            windows = windows.view(f"S{self.length}").ravel()
            order = np.argsort(windows, kind="stable")
            rows = rows[order]
            rows = rows[_has_smaller_document(windows[order], fields["document"][rows])]
            near[rows], far[rows] = np.minimum(near[rows], offset), offset
        return self._spans(fields, near, far)[far >= 0]

    def pack(self, entries: np.ndarray) -> bytes:
        """Serialize and compress entries. Numeric fields are byte-transposed to improve compression."""
        rows = self._bytes(entries)
        return zstandard.compress(
            rows[:, : self.text_bytes].tobytes()
            + rows[:, self.text_bytes :].T.tobytes(),
            3,
        )

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decompress and deserialize the output of ``pack``."""
        buffer = np.frombuffer(zstandard.decompress(packed), np.uint8)
        entries = np.empty(len(buffer) // self.entry.itemsize, self.entry)
        texts, metadata = np.split(buffer, [len(entries) * self.text_bytes])
        self._bytes(entries)[:, : self.text_bytes] = texts.reshape(len(entries), -1)
        self._bytes(entries)[:, self.text_bytes :] = metadata.reshape(
            -1, len(entries)
        ).T
        return entries


def _has_smaller_document(sorted_values: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    is_run_start = run_starts(sorted_values)
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )


class LeveledSuffixIndex:
    """Index of suffix arrays whose sizes decrease by powers of two (the logarithmic method: Bentley and Saxe, 1980).

    Exact duplicates are dropped whenever arrays are merged, so a passage ends up stored only once.
    """

    def __init__(self, layout: SuffixEntryLayout, batch_size: int):
        self.layout, self.batch_size = layout, batch_size
        self.arrays: list[np.ndarray] = []
        self._batch = []
        self._held = 0
        self._spans = []
        self._has_new = False

    def restore(self, array: np.ndarray) -> None:
        """Restore a persisted level that has already been matched against the other persisted levels.

        A level restored after new entries were added has not been matched against them, so it is treated as a batch.
        """
        if self._has_new:
            self.add(array)
        else:
            self.arrays = sorted([*self.arrays, array], key=len, reverse=True)

    def add(self, entries: np.ndarray) -> None:
        """Buffer new entries and index them once the buffer reaches ``batch_size``."""
        self._has_new = True
        self._batch.append(entries)
        self._held += len(entries)
        if self._held >= self.batch_size:
            self._index_batch()

    def settle(self) -> None:
        """Flush the buffer, then find exact duplicate windows among the entries with matching keys."""
        if self._held:
            self._index_batch()
        if self.arrays:
            matched_entries = np.concatenate(
                [self.layout.take_marked(array) for array in self.arrays]
            )
            self._spans.append(self.layout.repeated_windows(matched_entries))

    def take_spans(self) -> list[np.ndarray]:
        """Return and clear the duplicate spans found since the last call."""
        spans, self._spans = self._spans, []
        return spans

    def _index_batch(self) -> None:
        """Sort the batch, scan it against every level, then merge levels of similar size."""
        array = self._merged(self._batch)
        self._batch, self._held = [], 0
        self.layout.mark_neighbors(array)
        for level in self.arrays:
            self.layout.merge_scan(array, level)
        while (
            self.arrays and len(self.arrays[-1]).bit_length() <= len(array).bit_length()
        ):
            array = self._merged([self.arrays.pop(), array])
        self.arrays.append(array)

    def _merged(self, chunks: list[np.ndarray]) -> np.ndarray:
        array, duplicate_spans = self.layout.suffix_array(chunks)
        self._spans.append(duplicate_spans)
        return array
