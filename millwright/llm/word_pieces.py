"""Greedy longest-match WordPiece token counting in linear time (LinMaxMatch; Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from millwright.columns import ColumnLike
from millwright.llm.support import iter_texts, utf8

_ROOT = 0
_DEAD_STATE = -1
_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


class WordPieceCounter:
    """Token counter backed by a trie of vocabulary pieces, where word-initial pieces start with a space.

    When a node has no edge for the next byte, greedy matching emits some pieces and resumes on the remaining suffix.
    Both are precomputed: ``pops`` is the number of pieces emitted, and ``fail`` is the failure link to the suffix's
    node. Each byte is read once, and pieces are never materialized.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children, terminal_nodes = [{}], set()
        for piece in filter(None, pieces):
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
        self.edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self.fail = [_DEAD_STATE] * len(children)
        self.pops = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            node = queue.popleft()
            for byte, child in children[node].items():
                queue.append(child)
                fail_node = self.fail[node]
                pop_count = self.pops[node]
                while fail_node != _DEAD_STATE and byte not in children[fail_node]:
                    fail_node, pop_count = (
                        self.fail[fail_node],
                        pop_count + self.pops[fail_node],
                    )
                if child in terminal_nodes:
                    self.fail[child], self.pops[child] = _ROOT, 1
                elif fail_node != _DEAD_STATE:
                    self.fail[child], self.pops[child] = (
                        children[fail_node][byte],
                        pop_count,
                    )

    def count_word(self, word: bytes) -> int:
        """Count the pieces in a word. A word that greedy matching cannot tokenize counts as one unknown token."""
        edges = self.edges
        fail = self.fail
        pops = self.pops
        node, count = _ROOT, 0
        for byte in b" " + word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, count = fail[node], count + pops[node]
                if node == _DEAD_STATE:
                    return 1
            node = child
        while node > _ROOT:
            node, count = fail[node], count + pops[node]
        return count if node == _ROOT else 1

    def counts(self, text: ColumnLike) -> Column:
        """Return a struct of ``n_words`` and ``n_tokens`` for the full text, splitting words on ASCII whitespace.

        Null and empty texts yield zeros, and word length is unlimited. The result depends only on this column, so
        duplicate rows get the same counts, other columns are ignored, and empty input is supported.
        """

        def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cached_count_word = lru_cache(_MAX_CACHED_WORDS)(self.count_word)

            def count_tokens(words: list[bytes]) -> dict[str, int]:
                token_counts = [
                    (
                        cached_count_word(word)
                        if len(word) <= _MAX_CACHED_WORD_LENGTH
                        else self.count_word(word)
                    )
                    for word in words
                ]
                return {"n_words": len(words), "n_tokens": sum(token_counts)}

            for texts in batches:
                yield pa.array(
                    [count_tokens(text.split()) for text in iter_texts(texts)]
                )

        return arrow_udf(count_batches, "struct<n_words: long, n_tokens: long>")(
            utf8(text)
        )
