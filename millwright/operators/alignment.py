"""Global sequence alignment, expressed as runs of match, delete and insert operations."""

import math
from collections.abc import Iterator
from itertools import accumulate, groupby, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from millwright.columns import Names, as_list
from millwright.operators.custom import flat_map
from millwright.operators.pairs import co_occurring_pairs

_EDIT_RUN_SCHEMA = "step int, op string, start_a int, start_b int, symbols string"


def _lcs_skip_masks(a: str, b: str) -> Iterator[int]:
    """For each position in ``b``, yield a bitmask of the positions in ``a`` that can be skipped without losing a match.

    Bits are indexed from the end of ``a``. The masks are the columns of the longest common subsequence (LCS) table over
    all suffixes, encoded as bit vectors (Crochemore et al., 2001). Columns are computed backward but consumed forward,
    so only periodic checkpoints are stored and the rest are recomputed. Memory grows with ``sqrt(len(b))``.
    """
    reversed_a = np.frombuffer(a[::-1].encode("utf-32-le"), np.uint32)
    masks = {
        s: int.from_bytes(
            np.packbits(reversed_a == ord(s), bitorder="little"), "little"
        )
        for s in set(b)
    }
    all_ones = (1 << len(a)) - 1
    stride = math.isqrt(len(b)) + 1
    reversed_b = b[::-1]

    def advance_column(column: int, symbol: str) -> int:
        matched = column & masks[symbol]
        return ((column + matched) | (column - matched)) & all_ones

    checkpoints = islice(
        accumulate(reversed_b, advance_column, initial=all_ones), 0, len(b), stride
    )
    for start, column in reversed(list(zip(range(0, len(b), stride), checkpoints))):
        yield from list(
            accumulate(
                reversed_b[start : start + stride], advance_column, initial=column
            )
        )[:0:-1]


def _edit_operations(a: str, b: str) -> Iterator[str]:
    i = 0
    for symbol, skip_mask in zip(b, _lcs_skip_masks(a, b)):
        while i < len(a) and a[i] != symbol and skip_mask >> (len(a) - 1 - i) & 1:
            yield "delete"
            i += 1
        is_match = a[i : i + 1] == symbol
        yield "match" if is_match else "insert"
        i += is_match
    yield from repeat("delete", len(a) - i)


def edit_runs(a: str, b: str) -> Iterator[tuple[int, str, int, int, str]]:
    """Yield ``(step, op, start_a, start_b, symbols)`` for each run in the alignment with the most matches.

    Ties between alignments are broken at the first differing operation, preferring match, then delete, then insert.
    """
    i = j = 0
    for step, (op, run) in enumerate(groupby(_edit_operations(a, b)), 1):
        run_length = sum(1 for _ in run)
        yield step, op, i, j, (
            b[j : j + run_length] if op == "insert" else a[i : i + run_length]
        )
        i = i + run_length * (op != "insert")
        j = j + run_length * (op != "delete")


def alignment_steps(
    df: DataFrame, by: Names, id_col: str, sequence_col: str
) -> DataFrame:
    """Globally align every pair of sequences within each group and return one row per edit run.

    A pair is identified by ``<id_col>_a`` and ``<id_col>_b``, the latter being the greater ID. Each run has a one-based
    ``step``, an ``op``, the zero-based offsets ``start_a`` and ``start_b``, and its ``symbols``. Matches and deletions
    reconstruct the first sequence; matches and insertions reconstruct the second. Null sequences are treated as empty.
    """
    keys, a, b = as_list(by), col("a"), col("b")
    sequences_df = df.select(
        *keys, id_col, coalesce(sequence_col, lit("")).alias(sequence_col)
    )
    id_cols = [*keys, f"{id_col}_a", f"{id_col}_b"]
    pairs_df = co_occurring_pairs(sequences_df, keys, id_col, tile_size=32)
    flat_df = pairs_df.select(
        *keys, a[id_col], b[id_col], a[sequence_col], b[sequence_col]
    ).toDF(*id_cols, "_a", "_b")
    return flat_map(
        flat_df, lambda pair: edit_runs(*pair), _EDIT_RUN_SCHEMA, keep=id_cols
    )
