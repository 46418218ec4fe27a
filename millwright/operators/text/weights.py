"""TF-IDF weights in long format, one row per document and term. The vocabulary is a DataFrame, so it has no size limit."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, inline, log, sqrt

from millwright.columns import ColumnLike
from millwright.functions.text import token_counts
from millwright.runtime import checkpoint_to_parquet


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF model: the number of training documents and the document frequency ``df`` of each ``term``."""

    texts: int
    frequencies: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, tokens: ColumnLike, min_df: int = 1, max_df: float = 1.0
    ) -> "TfIdf":
        """Fit the vocabulary of terms found in at least ``min_df`` documents and at most a ``max_df`` fraction."""
        num_docs = df.count()
        doc_freqs = (
            df.select(explode(array_distinct(tokens)).alias("term"))
            .groupBy("term")
            .agg(count("*").alias("df"))
        )
        return cls(
            num_docs,
            checkpoint_to_parquet(
                doc_freqs.filter(col("df").between(min_df, max_df * num_docs))
            ),
        )

    @property
    def rarity(self) -> Column:
        """The smoothed inverse document frequency (IDF) of a row of ``frequencies``."""
        return log((1 + self.texts) / (1 + col("df"))) + 1

    def transform(
        self, df: DataFrame, key: str, tokens: ColumnLike, sublinear: bool = False
    ) -> DataFrame:
        """Return ``key``, ``term``, ``term_count``, ``df`` and ``weight``, dropping out-of-vocabulary terms.

        The weight is ``count * (ln((1 + texts) / (1 + df)) + 1)``, L2-normalized per document. ``sublinear`` replaces
        the count with ``1 + ln(count)``. Each input row is one document and should have a unique key; terms are
        counted within the row.
        """
        term_freq = 1 + log("term_count") if sublinear else col("term_count")
        raw_weight = term_freq * self.rarity
        # Sum in a fixed order so that identical documents get exactly the same weights.
        doc_window = (
            Window.partitionBy(key)
            .orderBy("_raw")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        weight = col("_raw") / sqrt(F.sum(col("_raw") * col("_raw")).over(doc_window))
        counts = df.select(key, inline(token_counts(tokens))).join(
            self.frequencies, "term"
        )
        return counts.withColumn("_raw", raw_weight).select(
            key, "term", "term_count", "df", weight.alias("weight")
        )


def tfidf(
    df: DataFrame,
    key: str,
    tokens: ColumnLike,
    max_df: float = 1.0,
    sublinear: bool = False,
) -> DataFrame:
    """Fit ``TfIdf`` on a corpus and transform the same corpus."""
    return TfIdf.fit(df, tokens, max_df=max_df).transform(df, key, tokens, sublinear)
