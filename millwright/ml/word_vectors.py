"""Word vectors trained by skip-gram with negative sampling, for vocabularies too large for a single machine.

The corpus is first aggregated into distinct word-context pairs. Words are hashed into shards, which partitions the
pairs into a square grid of tiles. Tiles on the same diagonal share no vectors, so they are trained in parallel without
averaging or losing updates. Each task holds one shard of word vectors and one of context vectors. An epoch iterates
over all diagonals (Gemulla et al., 2011), and the model is checkpointed after each diagonal.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from millwright.columns import desc
from millwright.functions.hashing import hash_bucket, uniform
from millwright.functions.vectors import dot, from_matrix, to_matrix
from millwright.ml.features import normalize_rows
from millwright.operators.joins import join_cross
from millwright.operators.sorting import top_k_per_group
from millwright.operators.text.counts import word_count
from millwright.runtime import (
    create_local_df,
    make_loop_checkpointer,
    checkpoint_to_parquet,
    scratch_path,
    get_tuning_setting,
    task_count,
)

_PAIRS_PER_STEP = 256
_NEGATIVE_SAMPLES_PER_STEP = 64
_NEGATIVE_SAMPLING_EXPONENT = 0.75
_MAX_VISITS = 32
_MODEL_COLUMNS = ["word", "is_context", "vector", "squares"]


def context_pairs(df: DataFrame, tokens: str, window: int) -> DataFrame:
    """Return the co-occurrence ``weight`` of each ``word`` and ``context`` at most ``window`` tokens apart.

    Adjacent words contribute 1 per occurrence, and the weight decays linearly with distance. This matches the expected
    weight under a randomly sized window.
    """
    words = col("words")
    shifted = [
        F.slice(words, offset + 1, F.size(words)).alias(f"after_{offset}")
        for offset in range(window + 1)
    ]
    stack_args = [
        arg
        for offset in range(1, window + 1)
        for arg in (col(f"after_{offset}"), lit(window + 1 - offset))
    ]
    forward_pairs = (
        df.select(col(tokens).alias("words"))
        .select(inline(arrays_zip(*shifted)))
        .select(
            col("after_0").alias("a"),
            stack(lit(window), *stack_args).alias("b", "closeness"),
        )
        .dropna()
        .groupBy("a", "b")
        .agg(F.sum("closeness").alias("closeness"))
    )
    symmetric_pairs = forward_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (word, context)", "closeness"
    )
    return symmetric_pairs.groupBy("word", "context").agg(
        (F.sum("closeness") / window).alias("weight")
    )


def gradients(
    words: np.ndarray,
    contexts: np.ndarray,
    negatives: np.ndarray,
    weights: np.ndarray,
    negative_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the gradients of a batch's weighted log-likelihood with respect to word, context and negative vectors.

    All pairs share the same negative samples. ``negative_weights`` gives their total weight for each pair.
    """

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(x / 2)

    pos_error = (weights * sigmoid(-(words * contexts).sum(1)))[:, None]
    neg_error = (
        negative_weights[:, None] * sigmoid(words @ negatives.T) / len(negatives)
    )
    return (
        pos_error * contexts - neg_error @ negatives,
        pos_error * words,
        -neg_error.T @ words,
    )


class _Shard:
    """An in-memory model shard during training, with an AdaGrad-style learning rate for each vector."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("word")
        self.vectors = to_matrix(self.rows["vector"]).astype(np.float32)
        self.squares = self.rows["squares"].to_numpy().copy()
        self.masses = self.rows["mass"].to_numpy()

    def places(self, words: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(words, self.rows["word"]).to_numpy()

    def climb(
        self, indices: np.ndarray, grads: np.ndarray, learning_rate: float
    ) -> None:
        order = np.argsort(indices, kind="stable")
        unique_indices, offsets = np.unique(indices[order], return_index=True)
        grad_sums = np.add.reduceat(grads[order], offsets)
        self.squares[unique_indices] += np.square(grad_sums).mean(1)
        self.vectors[unique_indices] += (
            grad_sums
            * (learning_rate / np.sqrt(self.squares[unique_indices] + 1e-12))[:, None]
        )

    def table(self) -> pa.Table:
        updated = {"vector": from_matrix(self.vectors), "squares": self.squares}
        return pa.table(
            {
                name: updated.get(name, self.rows[name])
                for name in self.rows.column_names
            },
            self.rows.schema,
        )


@dataclass(frozen=True)
class SkipGram:
    """Skip-gram trainer. Words whose relative frequency exceeds ``common_share`` are downweighted."""

    size: int = 50
    window: int = 5
    negatives: int = 5
    epochs: int = 5
    rate: float = 0.2
    common_share: float = 1e-3
    min_count: int = 1
    seed: int = 0

    def fit(
        self, df: DataFrame, tokens: str, pretrained: DataFrame | None = None
    ) -> DataFrame:
        """Train a word ``vector`` and a context ``vector`` for each ``word``, distinguished by ``is_context``.

        ``squares`` accumulates each vector's squared gradients, which determine its learning rate. Pass a
        ``pretrained`` model of the same ``size`` to resume training without its original corpus: new words are added,
        and words absent from ``df`` are left unchanged.

        ``df`` is scanned twice. The result does not depend on its row order or partitioning.
        """
        spark = df.sparkSession
        counts = checkpoint_to_parquet(
            word_count(df, tokens)
            .toDF("word", "uses")
            .filter(col("uses") >= self.min_count)
        )
        vocab_size, n_tokens, noise_total = counts.agg(
            count("*"), F.sum("uses"), F.sum(F.pow("uses", _NEGATIVE_SAMPLING_EXPONENT))
        ).first()
        pairs = checkpoint_to_parquet(
            self._damped(context_pairs(df, tokens, self.window), counts, n_tokens or 1)
        )
        shards_for_vectors = vocab_size / get_tuning_setting(
            spark, "wordsPerShard", 1 << 17
        )
        shards_for_pairs = math.sqrt(
            pairs.count() / get_tuning_setting(spark, "wordPairsPerTile", 1 << 20)
        )
        n_shards = max(math.ceil(shards_for_vectors), math.ceil(shards_for_pairs), 2)

        tiles = self._tiled(pairs, n_shards)
        model = self._untrained(counts, pairs, noise_total or 1)
        checkpoint_model = make_loop_checkpointer()
        if pretrained is not None:
            model = self._resumed(model, pretrained)
        for step in range(self.epochs * n_shards):
            model = checkpoint_model(self._after_diagonal(model, tiles, n_shards, step))
        trained = model.select(_MODEL_COLUMNS)
        return (
            trained
            if pretrained is None
            else trained.union(
                pretrained.join(counts, "word", "left_anti").select(_MODEL_COLUMNS)
            )
        )

    def _resumed(self, untrained: DataFrame, pretrained: DataFrame) -> DataFrame:
        if not pretrained.filter(F.size("vector") != self.size).isEmpty():
            raise ValueError(
                f"The earlier vectors do not all have {self.size} components."
            )
        saved_state = pretrained.select(
            "word", "is_context", struct("vector", "squares").alias("learned")
        )
        restored_cols = {
            name: coalesce(f"learned.{name}", name) for name in ("vector", "squares")
        }
        return (
            untrained.join(saved_state, ["word", "is_context"], "left")
            .withColumns(restored_cols)
            .drop("learned")
        )

    def _after_diagonal(
        self, model: DataFrame, tiles: DataFrame, n_shards: int, step: int
    ) -> DataFrame:
        diagonal = step % n_shards
        n_partitions = max(task_count(model.sparkSession), n_shards)
        tile = pmod(
            hash_bucket(n_shards, "word") - col("is_context").cast("int") * diagonal,
            n_shards,
        )
        inputs = model.withColumn("tile", tile), tiles.filter(
            col("diagonal") == diagonal
        )
        vectors, examples = (
            df.repartition(n_partitions, "tile").groupBy("tile") for df in inputs
        )
        return vectors.cogroup(examples).applyInArrow(
            lambda key, rows, pairs: self._train(key, rows, pairs, step),
            inputs[0].schema,
        )

    def _damped(self, pairs: DataFrame, counts: DataFrame, n_tokens: int) -> DataFrame:
        """Filter to in-vocabulary pairs and scale their weights by the expected effect of frequent-word subsampling."""
        keep_probs = counts.select(
            "word", sqrt(least(self.common_share * n_tokens / col("uses"), lit(1.0)))
        )
        scaled_weight = col("weight") * col("kept")
        for join_key in ("word", "context"):
            pairs = (
                pairs.join(keep_probs.toDF(join_key, "kept"), join_key)
                .withColumn("weight", scaled_weight)
                .drop("kept")
            )
        return pairs

    def _untrained(
        self, counts: DataFrame, pairs: DataFrame, noise_total: float
    ) -> DataFrame:
        """Initialize the model with random vectors.

        ``mass`` is the total pair weight for a word row and the negative sampling probability for a context row.
        """

        def init_component(index: Column) -> Column:
            return (
                uniform("word", "is_context", index, seed=self.seed) - 0.5
            ) / self.size

        word_stats = counts.join(
            pairs.groupBy("word").agg(F.sum("weight").alias("weight")), "word", "left"
        )
        mass = when(
            col("is_context"), F.pow("uses", _NEGATIVE_SAMPLING_EXPONENT) / noise_total
        ).otherwise(zeroifnull("weight"))
        return word_stats.withColumn("is_context", explode(lit([False, True]))).select(
            "word",
            "is_context",
            mass.alias("mass"),
            transform(sequence(lit(1), lit(self.size)), init_component)
            .cast("array<float>")
            .alias("vector"),
            lit(0.0).alias("squares"),
        )

    @staticmethod
    def _tiled(pairs: DataFrame, n_shards: int) -> DataFrame:
        """Write the pairs to Parquet partitioned by diagonal, so that each step reads only one partition."""
        tile = hash_bucket(n_shards, "word")
        tiled = pairs.withColumns(
            {
                "tile": tile,
                "diagonal": pmod(hash_bucket(n_shards, "context") - tile, n_shards),
            }
        )
        path = scratch_path(pairs.sparkSession, "word-pairs")
        tiled.hint("rebalance", "diagonal").write.partitionBy("diagonal").parquet(path)
        return pairs.sparkSession.read.schema(tiled.schema).parquet(path)

    def _train(
        self, key: tuple, model: pa.Table, pairs: pa.Table, step: int
    ) -> pa.Table:
        """Train one pass over a tile in random order. High-weight pairs are repeated, with their weight split evenly.

        Every word is trained on this shard's share of its negative samples, even if it has no pairs in this tile, so
        sharding introduces no bias.
        """
        words, contexts = (
            _Shard(model.filter(pc.equal(model["is_context"], flag)))
            for flag in (False, True)
        )
        if not (len(words.rows) and len(contexts.rows)):
            return model
        word_idx, context_idx = words.places(pairs["word"]), contexts.places(
            pairs["context"]
        )
        order = np.lexsort((context_idx, word_idx))
        unpaired = np.setdiff1d(np.arange(len(words.rows)), word_idx)
        word_idx, weights = (
            np.append(word_idx[order], unpaired),
            pairs["weight"].to_numpy(),
        )
        context_idx, weights = (
            np.pad(values[order], (0, len(unpaired)))
            for values in (context_idx, weights)
        )
        repeats = np.clip(np.ceil(weights), 1, _MAX_VISITS).astype(np.int64)
        negative_weights = (
            self.negatives
            * words.masses
            * contexts.masses.sum()
            / np.bincount(word_idx, repeats)
        )
        sample_weights = np.array(
            [weights / repeats, negative_weights[word_idx]], np.float32
        )

        rng = np.random.default_rng([self.seed, step, key[0].as_py()])
        sample_order = rng.permutation(
            np.repeat(np.arange(len(word_idx), dtype=np.int32), repeats)
        )
        noise_cdf = np.cumsum(contexts.masses)
        for start in range(0, len(sample_order), _PAIRS_PER_STEP):
            batch = sample_order[start : start + _PAIRS_PER_STEP]
            negative_idx = np.searchsorted(
                noise_cdf, rng.random(_NEGATIVE_SAMPLES_PER_STEP) * noise_cdf[-1]
            )
            vectors = (
                words.vectors[word_idx[batch]],
                contexts.vectors[context_idx[batch]],
                contexts.vectors[negative_idx],
            )
            word_grads, *context_grads = gradients(*vectors, *sample_weights[:, batch])
            words.climb(word_idx[batch], word_grads, self.rate)
            contexts.climb(
                np.append(context_idx[batch], negative_idx),
                np.vstack(context_grads),
                self.rate,
            )
        return pa.concat_tables([words.table(), contexts.table()])


def unit_vectors(model: DataFrame) -> DataFrame:
    """Return each ``word`` of a fitted model with its L2-normalized ``vector``, excluding context vectors."""
    normalized = normalize_rows(col("vector").cast("array<double>"))
    return model.filter("NOT is_context").select("word", normalized.alias("vector"))


def word2vec(df: DataFrame, tokens: str, **options) -> DataFrame:
    """Train skip-gram and return an L2-normalized ``vector`` per ``word``. All words are included by default."""
    return unit_vectors(SkipGram(**options).fit(df, tokens))


def word_drift(base_model: DataFrame, updated_model: DataFrame) -> DataFrame:
    """Compute each ``word``'s ``drift``: the cosine distance between its vectors before and after further training.

    ``updated_model`` must have been initialized from ``base_model`` so that their vector spaces are aligned (Kim et
    al., 2014). Drift is null for words missing from ``base_model``.
    """
    joined = unit_vectors(updated_model).join(
        unit_vectors(base_model).toDF("word", "before"), "word", "left"
    )
    return joined.select("word", (1 - dot("vector", "before")).alias("drift"))


def analogies(
    vectors: DataFrame, queries: Sequence[tuple[str, str, str]], k: int = 1
) -> DataFrame:
    """Solve analogies of the form "``a`` is to ``b`` as ``c`` is to what?".

    Returns the top ``k`` ``word``s per query by ``similarity``, excluding the query words.
    """
    query_df = create_local_df(
        vectors.sparkSession, queries, "a string, b string, c string"
    )
    for join_key in "abc":
        query_df = query_df.join(vectors.toDF(join_key, f"vector_{join_key}"), join_key)
    target = zip_with(
        zip_with("vector_b", "vector_a", lambda b, a: b - a),
        "vector_c",
        lambda diff, c: diff + c,
    )
    candidates = join_cross(
        vectors, query_df.select("a", "b", "c", normalize_rows(target).alias("target"))
    )
    scored = candidates.filter("word NOT IN (a, b, c)").select(
        "a", "b", "c", "word", dot("vector", "target").alias("similarity")
    )
    return top_k_per_group(scored, ["a", "b", "c"], [desc("similarity"), "word"], k)
