"""Tokenization, stop word removal and text normalization."""

import re
import string
import unicodedata
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from millwright.columns import ColumnLike, as_column
from millwright.functions.nested import bind

TOKEN_PATTERNS = {
    "word": r"[\p{L}\p{N}_]+",
    "term": r"[\p{L}\p{N}_]{2,}",
    "letters": r"\p{L}+",
    "chunk": r"\S+",
    "sentence": r"(?s)\S.*?(?:[.!?](?=\s|\z)|(?=\s*\z))",
}


def tokenize(column: ColumnLike, unit: str = "word", lower: bool = True) -> Column:
    """Split text into an ordered array of tokens. Null input returns an empty array.

    ``unit`` is ``word`` (letters, digits and underscores), ``term`` (words of two or more characters), ``letters``,
    ``chunk`` (delimited by ASCII whitespace) or ``sentence``.
    """
    text = coalesce(as_column(column), lit(""))
    return regexp_extract_all(
        F.lower(text) if lower else text, lit(TOKEN_PATTERNS[unit]), 0
    )


def get_stop_words(
    language: str = "english", add: Iterable[str] = (), keep: Iterable[str] = ()
) -> list[str]:
    """Return Spark's stop words for a language, plus domain words in ``add``, minus those in ``keep`` (e.g. ``not``)."""
    return sorted({*StopWordsRemover.loadDefaultStopWords(language), *add} - set(keep))


def remove_stopwords(tokens: ColumnLike, stop_words: Iterable[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    words = list(stop_words)
    return (
        F.filter(tokens, lambda token: ~token.isin(words))
        if words
        else as_column(tokens)
    )


def ngrams(tokens: ColumnLike, n: int) -> Column:
    """Return the n-grams of a token array as space-separated strings."""

    def build_ngrams(words: Column) -> Column:
        first_words = F.slice(words, 1, greatest(size(words) - (n - 1), lit(0)))
        return transform(
            first_words,
            lambda word, i: concat_ws(" ", word, *[words[i + k] for k in range(1, n)]),
        )

    return as_column(tokens) if n == 1 else bind(tokens, build_ngrams)


def token_counts(tokens: ColumnLike) -> Column:
    """Return term frequencies as sorted ``(term, term_count)`` structs, computed per row without a shuffle."""

    def run_length_encode(words: Column) -> Column:
        end_markers = transform(
            words, lambda word, i: when(~word.eqNullSafe(get(words, i + 1)), i + 1)
        )

        def build_entries(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, i: struct(
                    words[end - 1].alias("term"),
                    (end - coalesce(get(ends, i - 1), lit(0))).alias("term_count"),
                ),
            )

        return bind(F.filter(end_markers, lambda end: end.isNotNull()), build_entries)

    return bind(sort_array(tokens), run_length_encode)


def strip_punctuation(column: ColumnLike, keep: str = "", delete: str = "") -> Column:
    """Replace ASCII punctuation with spaces, preserving characters in ``keep`` and removing those in ``delete``."""
    to_replace = "".join(
        char for char in string.punctuation if char not in keep + delete
    )
    return translate(column, to_replace + delete, " " * len(to_replace))


def fold_accents(column: ColumnLike) -> Column:
    """Strip accents by applying Unicode NFKD normalization and dropping all non-ASCII characters."""

    def to_ascii(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: unicodedata.normalize("NFKD", text)
            .encode("ascii", "ignore")
            .decode(),
            na_action="ignore",
        )

    # Send only non-ASCII text to the Python UDF; ASCII text stays in the JVM.
    non_ascii = when(octet_length(column) > length(column), as_column(column))
    return coalesce(pandas_udf(to_ascii, "string")(non_ascii), column)


def expand_contractions(
    column: ColumnLike,
    contractions: Mapping[str, str],
    ignore_case: bool = True,
    keep_apostrophes: bool = False,
) -> Column:
    """Expand contractions in the order given, then remove remaining apostrophes unless ``keep_apostrophes`` is set.

    The first letter's case is preserved when the contraction and its expansion start with the same letter.
    """
    text = as_column(column)
    for contraction, expansion in contractions.items():
        if not ignore_case:
            text = replace(text, lit(contraction), lit(expansion))
            continue
        prefix_len = int(contraction[:1].lower() == expansion[:1].lower())
        pattern = f"(?i)(?<first>{re.escape(contraction[:prefix_len])}){re.escape(contraction[prefix_len:])}"
        text = regexp_replace(
            text,
            pattern,
            "${first}" + re.sub(r"([$\\])", r"\\\1", expansion[prefix_len:]),
        )
    return text if keep_apostrophes else replace(text, lit("'"))
