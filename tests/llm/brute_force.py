"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def hamming_components(fingerprints, max_distance: int) -> dict:
    nodes = set(fingerprints)
    edges = (
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return components(nodes, edges)


def simhash_groups(rows) -> list[tuple]:
    """Return the ID, unsigned SimHash fingerprint and near-duplicate group ID of each row."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    component_ids = hamming_components(
        [fingerprint for _, fingerprint in fingerprints], 2
    )
    group_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in fingerprints if row[0] is not None
    ):
        group_ids.setdefault(component_ids[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, group_ids.get(component_ids[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


def repeated_spans(rows, window_size: int) -> list[list[tuple[int, int]]]:
    """Return each row's maximal byte spans covered by windows that also occur in a row with a smaller ID."""
    docs = [
        (doc_id, (text or "").encode() if doc_id is not None else b"")
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in docs if row[1]):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[start : start + window_size], doc_id)
    result = []
    for doc_id, text in docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        result.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return result


def kept_runs(text: str | None, spans) -> list[bytes]:
    bounds = [0, *[offset for span in spans for offset in span], None]
    return [
        (text or "").encode()[start:end]
        for start, end in zip(bounds[::2], bounds[1::2])
    ]


def substring_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def count_greedy_subwords(word: bytes, vocabulary) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        size = next(
            (
                size
                for size in range(min(len(remaining), 200), 0, -1)
                if remaining[:size] in vocabulary
            ),
            0,
        )
        if not size:
            return 1
        remaining, count = remaining[size:], count + 1
    return count


def top_k_inner_products(queries, candidates, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in candidates
            if key != query_id
        ]
        rows += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def phrase_counts(rows, max_words: int = 4) -> Counter:
    """Count word n-grams, keyed by language and word tuple."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0a-\x0d]", _ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                phrases = zip(*[words[start:] for start in range(size)])
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def collocations(rows, min_count: int, top_k: int) -> list[tuple]:
    counts = phrase_counts(rows)
    result = []
    for lang in {lang for lang, _ in counts}:
        freq = {
            words: count
            for (language, words), count in counts.items()
            if language == lang
        }
        candidates = {
            " ".join(words): words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        total_words, scored = (
            sum(count for words, count in freq.items() if len(words) == 1),
            [],
        )
        for phrase, words in candidates.items():
            superphrase_counts = (
                freq[other]
                for text, other in candidates.items()
                if other != words and f" {phrase} " in f" {text} "
            )
            if all(100 * count < 80 * freq[words] for count in superphrase_counts):
                splits = [
                    (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
                ]
                score, _, prefix_count, suffix_count = min(
                    (2_000_000 * freq[words] // (x + y), k, x, y) for k, x, y in splits
                )
                scored.append(
                    (
                        phrase,
                        freq[words],
                        prefix_count,
                        suffix_count,
                        total_words,
                        score,
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return result


def bm25_search(
    rows, queries, k: int, saturation: int = 20, length_percent: int = 50
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", _ascii_lower(text))
        )

    docs = [
        (doc_id, term_counts)
        for doc_id, text in rows
        if (term_counts := count_terms(text))
    ]
    total_terms = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    length_norms = [
        100 - length_percent + length_percent * tf.total() * len(docs) // total_terms
        for _, tf in docs
    ]
    result = []
    for query_id in {key for key, _ in queries}:
        query_terms, scored = {
            term
            for key, text in queries
            if key == query_id
            for term in count_terms(text)
        }, []
        for (doc_id, tf), norm in zip(docs, length_norms):
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + saturation * norm))
                for t in query_terms & tf.keys()
            )
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        result += [
            (query_id, rank, row[3], -row[0])
            for rank, row in enumerate(sorted(scored)[:k], 1)
        ]
    return result


def substring_distance_vectorized(pattern: str, text: str) -> int:
    """Compute ``substring_distance``, vectorizing each row of the dynamic programming table."""
    positions = np.arange(len(text) + 1)
    code_points = np.array(list(map(ord, text)))
    row = np.zeros_like(positions)
    for i, pattern_char in enumerate(pattern, 1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(pattern_char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())
