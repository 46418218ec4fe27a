"""Operators for DNA sequences stored as one uppercase string per row."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    instr,
    lit,
    pandas_udf,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    stack,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from millwright.columns import ColumnLike, Names, as_list
from millwright.functions.nested import bind
from millwright.operators.pairs import co_occurring_pairs
from millwright.runtime import checkpoint_to_parquet

# The standard genetic code: one amino acid per codon, with bases in the order T, C, A, G. "*" marks a stop codon.
GENETIC_CODE = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"


def complement(sequence: ColumnLike) -> Column:
    """Return the complementary sequence. Symbols other than A, C, G and T are unchanged."""
    return F.translate(sequence, "ACGT", "TGCA")


def reverse_complement(sequence: ColumnLike) -> Column:
    """Return the reverse complement of a DNA sequence."""
    return reverse(complement(sequence))


def transcribe(sequence: ColumnLike) -> Column:
    """Transcribe DNA to RNA."""
    return F.translate(sequence, "T", "U")


def translate(sequence: ColumnLike) -> Column:
    """Translate DNA to protein, starting at the first base.

    Codons containing an unknown symbol translate to X. A trailing partial codon is ignored.
    """

    def translate_codon(codon: Column) -> Column:
        index = conv(codon, 4, 10).cast("int")
        return when(codon.contains("?"), "X").otherwise(
            substr(lit(GENETIC_CODE), index + 1, lit(1))
        )

    digits = F.translate(regexp_replace(sequence, "[^ACGT]", "?"), "TCAG", "0123")
    return array_join(
        transform(regexp_extract_all(digits, lit("..."), 0), translate_codon), ""
    )


def sequence_composition(
    df: DataFrame,
    sequence: str,
    motifs: Mapping[str, str] | None = None,
    overlapping: bool = True,
) -> DataFrame:
    """Add the sequence length, base counts and ``gc_percent``, plus ``<name>_qty`` and ``<name>_first`` per motif.

    ``<name>_first`` is the zero-based position of the first occurrence, or -1 if the motif is absent.
    """
    length = F.length(sequence)
    base_counts = {
        f"{base.lower()}_qty": length - F.length(replace(sequence, lit(base)))
        for base in "ACGT"
    }
    columns = {
        "seq_length": length,
        **base_counts,
        "other_qty": length - sum(base_counts.values()),
    }
    columns["gc_percent"] = try_divide(
        100.0 * (base_counts["g_qty"] + base_counts["c_qty"]), length
    )
    for name, motif in (motifs or {}).items():
        columns[f"{name}_qty"] = regexp_count(
            sequence, lit(rf"(?=\Q{motif}\E)" if overlapping else rf"\Q{motif}\E")
        )
        columns[f"{name}_first"] = instr(sequence, motif) - 1
    return df.withColumns(columns)


def sequence_translate(df: DataFrame, sequence: str, min_length: int = 1) -> DataFrame:
    """Translate each ``strand`` and split at stop codons, returning one row per ``peptide`` with ``peptide_length``.

    ``length_rank`` ranks a strand's peptides by descending length, breaking ties by position. No shuffle is needed.
    """

    def sort_by_length_desc(peptides: Column) -> Column:
        keyed = transform(
            peptides,
            lambda peptide, i: struct(-F.length(peptide), i, peptide.alias("peptide")),
        )
        return sort_array(keyed)["peptide"]

    strands = stack(
        lit(2),
        lit("forward"),
        col(sequence),
        lit("reverse"),
        reverse_complement(sequence),
    )
    filtered_peptides = F.filter(
        split(translate("_bases"), r"\*"),
        lambda peptide: F.length(peptide) >= min_length,
    )
    return (
        df.select("*", strands.alias("strand", "_bases"))
        .select(
            "*",
            posexplode(bind(filtered_peptides, sort_by_length_desc)).alias(
                "length_rank", "peptide"
            ),
        )
        .withColumns(
            {
                "length_rank": col("length_rank") + 1,
                "peptide_length": F.length("peptide"),
            }
        )
        .drop(sequence, "_bases")
    )


def _hamming_and_lcs(a: str, b: str) -> tuple[int, int]:
    """Return the Hamming distance and the length of the longest common subsequence (LCS).

    The LCS length is computed with the bit-vector algorithm of Crochemore et al. (2001).
    """
    codes_a, codes_b = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in (a, b)
    )
    masks = {
        symbol: int.from_bytes(
            np.packbits(codes_a == ord(symbol), bitorder="little"), "little"
        )
        for symbol in set(b)
    }
    row = full_mask = (1 << len(a)) - 1
    for symbol in b:
        matched = row & masks[symbol]
        row = ((row + matched) | (row - matched)) & full_mask
    return (
        np.count_nonzero(codes_a[: len(b)] != codes_b[: len(a)]),
        len(a) - row.bit_count(),
    )


def sequence_pair_scores(
    df: DataFrame, family: Names, member: str, sequence: str
) -> DataFrame:
    """Score each pair of full sequences within a family, returning rows where ``<member>_a`` < ``<member>_b``.

    ``hamming`` is computed over the shorter length. ``align_score`` is the optimal global alignment score with 1 per
    match and no penalties, and ``similarity_pct`` is that score as a percentage of the first sequence's length.
    """

    def score_pairs(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_hamming_and_lcs, a, b), columns=["hamming", "align_score"]
        )

    a, b = col("a"), col("b")
    scores = pandas_udf(score_pairs, "hamming int, align_score int")(
        a[sequence], b[sequence]
    )
    pairs_df = co_occurring_pairs(
        df.select(*as_list(family), member, sequence), family, member, tile_size=32
    )
    return pairs_df.withColumn("_scores", scores).select(
        *as_list(family),
        a[member].alias(f"{member}_a"),
        b[member].alias(f"{member}_b"),
        "_scores.*",
        try_divide(100.0 * col("_scores.align_score"), F.length(a[sequence])).alias(
            "similarity_pct"
        ),
    )


def kmer_matches(
    df: DataFrame, family: Names, member: str, sequence: str, k: int
) -> DataFrame:
    """Count k-mer ``matches`` for each pair of family members. A match is a pair of positions with the same k-mer."""
    kmers = explode(regexp_extract_all(sequence, lit(f"(?=(.{{{k}}}))"), 1)).alias(
        "_kmer"
    )
    counts_df = checkpoint_to_parquet(
        df.select(*as_list(family), member, kmers)
        .groupBy(*as_list(family), "_kmer", member)
        .count()
    )
    a, b = col("a"), col("b")
    return (
        co_occurring_pairs(counts_df, [*as_list(family), "_kmer"], member)
        .groupBy(
            *as_list(family),
            a[member].alias(f"{member}_a"),
            b[member].alias(f"{member}_b"),
        )
        .agg(F.sum(a["count"] * b["count"]).alias("matches"))
    )
