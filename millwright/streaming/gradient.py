"""Online logistic regression on hashed token features, trained per micro-batch with stochastic gradient descent.

Each batch is sharded by row key. Every task starts from the stored weights and runs AdaGrad on its shard. The results
are averaged per feature, weighted by each shard's sum of squared gradients, so a feature that occurs in only one shard
gets its full update. Weights are stored in a table whose size is bounded by the hash space rather than by the data.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, arrow_udf, col, lit, transform

from millwright.functions.hashing import hash_bucket, row_hash
from millwright.functions.numbers import exact_sum
from millwright.operators.aggregates import group_aggregate
from millwright.runtime import get_tuning_setting, task_count
from millwright.sources.merging import BucketedTable, KeyBuckets
from millwright.streaming.sinks import run_available_now

_WEIGHTS_SCHEMA = "place long, weight double, squares double, batch_id long"
_WEIGHT_UPDATE_SCHEMA = "place long, weight double, before double, gained double"
_MINI_BATCH_SIZE = 16


class _Examples(NamedTuple):
    """A sparse feature matrix in row-sorted COO format: L2-normalized token counts plus an intercept feature of 1."""

    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashed: pa.Array, intercept_index: int) -> "_Examples":
        flat_indices = (
            pc.list_parent_indices(hashed).to_numpy() * (intercept_index + 1)
            + hashed.flatten().to_numpy()
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, cols = np.divmod(flat_indices, intercept_index + 1)
        norms = np.sqrt(np.bincount(rows, counts**2) - 1)
        return cls(
            rows, cols, counts / np.where(cols == intercept_index, 1, norms[rows])
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            np.bincount(self.rows, self.values * weights[self.places]) / 2
        )


@dataclass(frozen=True)
class GradientDescentConfig:
    """AdaGrad hyperparameters.

    ``places`` is the number of hashed features, ``rate`` the initial learning rate, ``penalty`` the L2 penalty per
    feature occurrence, and ``passes`` the number of epochs per batch.
    """

    places: int = 1 << 20
    rate: float = 0.5
    penalty: float = 1e-4
    passes: int = 3

    def hashed(self, tokens: Column) -> Column:
        """Hash each token to a feature index and append the intercept index, which follows all the others."""
        return array_append(
            transform(tokens, lambda token: hash_bucket(self.places, token)),
            self.places,
        )

    def dense(self, model: pa.Table, col_name: str) -> np.ndarray:
        values = np.zeros(self.places + 1)
        values[model["place"].to_numpy()] = model[col_name].to_numpy()
        return values

    def through(self, shard: pa.Table, model: pa.Table) -> pa.Table:
        """Run AdaGrad on a shard and return each feature's new ``weight`` and added squared gradients (``gained``)."""
        shard = shard.sort_by("turn")
        labels = shard["label"].to_numpy()
        examples = _Examples.of(shard["hashed"].combine_chunks(), self.places)
        weights = self.dense(model, "weight")
        prev_grad_sq = self.dense(model, "squares")
        grad_sq = prev_grad_sq.copy()
        row_offsets = np.arange(0, len(shard) + _MINI_BATCH_SIZE, _MINI_BATCH_SIZE)
        bounds = np.searchsorted(examples.rows, row_offsets)
        for row_offset, start, stop in [
            *zip(row_offsets, bounds, bounds[1:])
        ] * self.passes:
            rows, cols, values = (array[start:stop] for array in examples)
            errors = (
                _Examples(rows - row_offset, cols, values).probabilities(weights)[
                    rows - row_offset
                ]
                - labels[rows]
            )
            batch_features, inverse = np.unique(cols, return_inverse=True)
            gradients = np.bincount(
                inverse, errors * values + self.penalty * weights[cols]
            )
            grad_sq[batch_features] += gradients**2
            weights[batch_features] -= (
                self.rate * gradients / np.sqrt(grad_sq[batch_features] + 1e-12)
            )
        features = np.unique(examples.places)
        delta = grad_sq[features] - prev_grad_sq[features]
        return pa.table(
            {
                "place": features,
                "weight": weights[features],
                "before": prev_grad_sq[features],
                "gained": delta,
            }
        )


class OnlineLogisticRegression:
    """A model trained on a single stream. Each weight is stored at ``path`` with the last batch ID that updated it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: GradientDescentConfig = GradientDescentConfig(),
    ):
        self.descent = config
        self.table = BucketedTable(
            spark, path, "place", KeyBuckets("place", width=1 << 19)
        )

    def weights(self) -> DataFrame:
        return self.table.read(_WEIGHTS_SCHEMA)

    def learn(
        self, batch_df: DataFrame, batch_id: int, key: str, tokens: Column, label: str
    ) -> None:
        """Update the stored weights from rows labelled 0 or 1, skipping batches that have already been applied."""
        spark = batch_df.sparkSession
        config = self.descent
        model = self.weights().toArrow()
        if len(model) and pc.max(model["batch_id"]).as_py() >= batch_id:
            return
        n_shards = max(
            math.ceil(
                batch_df.count()
                / get_tuning_setting(spark, "examplesPerDescent", 1 << 15)
            ),
            2,
        )
        train_df = batch_df.select(
            hash_bucket(n_shards, key),
            row_hash(key, seed="turn"),
            config.hashed(tokens),
            label,
        )
        updates_df = (
            train_df.toDF("shard", "turn", "hashed", "label")
            .repartition(task_count(spark), "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: config.through(shard, model), _WEIGHT_UPDATE_SCHEMA
            )
        )
        importance = col("gained") + 1e-6
        weight = exact_sum(importance * col("weight")) / exact_sum(importance)
        grad_sq = F.max("before") + exact_sum("gained")
        averaged_df = group_aggregate(
            updates_df, "place", weight=weight, squares=grad_sq
        )
        self.table.merge(averaged_df.withColumn("batch_id", lit(batch_id).cast("long")))

    def follow(
        self,
        stream_df: DataFrame,
        key: str,
        tokens: Column,
        label: str,
        checkpoint: str,
    ) -> None:
        """Train on all available batches, then stop. The next call resumes from the checkpoint."""
        writer = stream_df.writeStream.foreachBatch(
            lambda df, batch_id: self.learn(df, batch_id, key, tokens, label)
        )
        run_available_now(writer, checkpoint)

    def probability(self, tokens: Column) -> Column:
        """Predict the probability of label 1 from the currently stored weights. An untrained model returns 0.5."""
        config = self.descent
        model = self.weights().select("place", "weight").toArrow()

        def score(hashed: pa.Array) -> pa.Array:
            return pa.array(
                _Examples.of(hashed, config.places).probabilities(
                    config.dense(model, "weight")
                )
            )

        return arrow_udf(score, "double")(config.hashed(tokens))
