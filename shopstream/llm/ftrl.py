"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL; McMahan et al. 2013)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

_EXAMPLES_PER_SHARD = 1_000
_TEMPERATURES = np.geomspace(0.02, 50, 241)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with elastic-net penalties and learning rate alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(self, examples: DataFrame, n_features: int, n_classes: int) -> np.ndarray:
        """Fit feature-by-class weights to rows of `label`, sparse `features` and `values`, and a random `draw`.

        In each epoch, every shard starts from the same state and trains on one example at a time, and the
        resulting deltas are averaged. Only the optimizer state is collected to the driver.
        """
        n_shards = max(1, -(-examples.count() // _EXAMPLES_PER_SHARD))
        sharded = examples.withColumn("shard", pmod(xxhash64("draw"), lit(n_shards)))
        state = np.zeros((2, n_features, n_classes), np.float32)
        for _ in range(self.epochs):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
            deltas = self._changes(sharded, broadcast_state).toArrow()
            broadcast_state.unpersist()
            state.reshape(-1)[deltas["cell"].to_numpy()] += (
                deltas["change"].to_numpy() / n_shards
            )
        return self.weights(*state)

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted (`z`) and squared gradients; zero where |z| <= `l1`."""
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def _changes(self, sharded: DataFrame, initial_state: Broadcast) -> DataFrame:
        def train_shard(shard: pa.Table) -> pa.Table:
            state = initial_state.value.copy()
            shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
            for label, features, values in zip(
                shard["label"], shard["features"], shard["values"], strict=True
            ):
                self._step(
                    state,
                    features.values.to_numpy(),
                    values.values.to_numpy(),
                    label.as_py(),
                )
            delta = (state - initial_state.value).reshape(-1)
            changed_idx = np.flatnonzero(delta)
            return pa.table({"cell": changed_idx, "change": delta[changed_idx]})

        shard_deltas = sharded.groupBy("shard").applyInArrow(
            train_shard, "cell long, change float"
        )
        return shard_deltas.groupBy("cell").agg(F.sum("change").alias("change"))

    def _step(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, grad_sq_sum = state.take(features, axis=1)
        weights = self.weights(z, grad_sq_sum)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        state[0, features] = (
            z
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )
        state[1, features] = new_grad_sq_sum


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    return np.exp(_log_softmax(logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out log loss (Guo et al. 2017), or 1 if there are no examples.

    As in Platt scaling, the labels are smoothed with the weight of one example. Otherwise a model with no
    held-out errors would be calibrated to full confidence on every input.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1 / n_classes) / (
        n_examples + 1
    )
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
