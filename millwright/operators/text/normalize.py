"""Normalize raw text into a plain sequence of words."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    translate,
)

from millwright.columns import ColumnLike, Names, as_list
from millwright.functions.conditional import case_when, map_values
from millwright.functions.text import (
    expand_contractions,
    fold_accents,
    remove_stopwords,
)


def normalize_tokens(
    tokens: ColumnLike,
    dictionary: Mapping[str, str],
    suffix_rules: Mapping[str, str] | None = None,
    min_stem: int = 3,
) -> Column:
    """Normalize tokens using a small dictionary.

    Unmatched tokens fall back to the first matching suffix rule that leaves at least ``min_stem`` characters.
    """

    def normalize_token(token: Column) -> Column:
        rules = [
            (
                token.endswith(suffix) & (length(token) >= len(suffix) + min_stem),
                concat(left(token, length(token) - len(suffix)), lit(replacement)),
            )
            for suffix, replacement in (suffix_rules or {}).items()
        ]
        return coalesce(map_values(token, dictionary), case_when(rules, token))

    return transform(tokens, normalize_token)


def normalize_terms(
    df: DataFrame, key: Names, tokens: str, dictionary: DataFrame
) -> DataFrame:
    """Normalize tokens by joining to a lookup table of any size, with one (word, stem or lemma) row per word."""
    keys = as_list(key)
    normalized_df = (
        df.select(*keys, posexplode(tokens).alias("_at", "_word"))
        .join(dictionary.toDF("_word", "_base"), "_word", "left")
        .groupBy(*keys)
        .agg(
            sort_array(
                collect_list(struct("_at", coalesce("_base", "_word").alias("base")))
            ).alias("_mapped")
        )
    )
    return (
        df.join(normalized_df, keys, "left")
        .withColumn(tokens, coalesce("_mapped.base", tokens))
        .drop("_mapped")
    )


@dataclass(frozen=True)
class NormalizationSteps:
    """Flags that enable each step of ``normalize_corpus``, listed in execution order."""

    markup: bool = True
    accents: bool = True
    lower_case: bool = True
    contractions: bool = True
    symbols: bool = True
    digits: bool = True
    word_forms: bool = True
    stop_words: bool = True


ALL_STEPS = NormalizationSteps()


def normalize_corpus(
    df: DataFrame,
    text: str,
    contractions: Mapping[str, str],
    word_forms: Mapping[str, str],
    stop_words: Collection[str],
    steps: NormalizationSteps = ALL_STEPS,
    name: str = "clean_text",
) -> DataFrame:
    """Add a column of normalized text, with words separated by single spaces. Nulls are preserved."""
    clean_text = col(text)
    if steps.markup:
        clean_text = replace(
            regexp_replace(clean_text, "<[^>]*+>", " "), lit("&amp;"), lit("&")
        )
    if steps.accents:
        clean_text = fold_accents(clean_text)
    if steps.lower_case:
        clean_text = lower(clean_text)
    if steps.contractions:
        clean_text = expand_contractions(
            clean_text,
            contractions,
            ignore_case=not steps.lower_case,
            keep_apostrophes=True,
        )
    if steps.symbols:
        clean_text = regexp_replace(
            translate(clean_text, ".!(){}", " " * 6), r"[^\p{L}\p{N}\s]+", ""
        )
    if steps.digits:
        clean_text = regexp_replace(clean_text, r"\p{N}+", "")
    words = regexp_extract_all(clean_text, lit(r"\S+"), 0)
    if steps.word_forms:
        words = normalize_tokens(words, word_forms)
    if steps.stop_words:
        words = remove_stopwords(words, stop_words)
    return df.withColumn(name, array_join(words, " "))
