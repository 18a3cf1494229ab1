"""Fitting a feed-forward network to mostly empty vectors.

Spark's perceptron trainer keeps every slot of every row, so one-hot features fill the executors' memory with zeros. Here
a row costs only the slots that it sets. Each step broadcasts the weights, sums the loss and its gradient on the
executors, and hands the driver the one sum.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabscore.functions.vectors import set_slots
from tabscore.session import reliable_checkpoint

# Executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _layer_weights(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix (inputs x outputs) and offsets in the flat weights."""
    out, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        end = at + n_in * n_out
        out.append((weights[at:end].reshape(n_in, n_out), weights[end:end + n_out]))
        at = end + n_out
    return out


def _add_gradient(total: np.ndarray, weights: np.ndarray, layers: list[int], lengths: np.ndarray, slots: np.ndarray,
                  values: np.ndarray, labels: np.ndarray) -> float:
    """Add the rows' gradient to ``total`` and return their loss (cross-entropy)."""
    parts, sums = _layer_weights(weights, layers), _layer_weights(total, layers)
    n = len(labels)
    row = np.repeat(np.arange(n), lengths)
    first = parts[0][0]
    z = np.stack([np.bincount(row, values * first[slots, h], n) for h in range(layers[1])], axis=1) + parts[0][1]
    activations = []
    for matrix, offsets in parts[1:]:
        activations.append(0.5 * (1 + np.tanh(0.5 * z)))
        z = activations[-1] @ matrix + offsets
    z = z - z.max(axis=1, keepdims=True)
    log_p = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
    delta = np.exp(log_p)
    delta[np.arange(n), labels] -= 1
    for a, (matrix, _), (d_matrix, d_offsets) in zip(activations[::-1], parts[:0:-1], sums[:0:-1]):
        d_matrix += a.T @ delta
        d_offsets += delta.sum(axis=0)
        delta = delta @ matrix.T * a * (1 - a)
    for h in range(layers[1]):
        sums[0][0][:, h] += np.bincount(slots, values * delta[row, h], layers[0])
    sums[0][1][:] += delta.sum(axis=0)
    return -float(log_p[np.arange(n), labels].sum())


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int,
             tolerance: float = 1e-6, memory: int = 10) -> np.ndarray:
    """L-BFGS with step halving. ``evaluate`` returns loss and gradient; stops when a step gains less than ``tolerance`` of the loss."""
    w, (loss, gradient) = start, evaluate(start)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, shares = -gradient, []
        for s, y in reversed(steps):
            shares.append(s @ direction / (s @ y))
            direction = direction - shares[-1] * y
        if steps:
            s, y = steps[-1]
            direction = direction * (s @ y / (y @ y))
        else:
            direction = direction / max(np.linalg.norm(gradient), 1e-300)
        for (s, y), share in zip(steps, reversed(shares)):
            direction = direction + (share - y @ direction / (s @ y)) * s
        slope, size = gradient @ direction, 1.0
        for _ in range(30):
            moved = w + size * direction
            new_loss, new_gradient = evaluate(moved)
            if new_loss <= loss + 1e-4 * size * slope:
                break
            size /= 2
        else:
            return w
        s, y = moved - w, new_gradient - gradient
        if s @ y > 1e-12 * (y @ y):
            steps = [*steps, (s, y)][-memory:]
        gain = loss - new_loss
        w, loss, gradient = moved, new_loss, new_gradient
        if gain <= tolerance * abs(loss):
            break
    return w


def fit_network(df: DataFrame, layers: list[int], seed: int, max_iter: int, features: str, label: str) -> np.ndarray:
    """Weights of a network with ``layers`` units (sigmoid, the last one softmax), in the order of Spark's perceptron.

    ``features`` is a vector or an ``array<double>``, ``label`` the class index. The loss is the mean cross-entropy.
    """
    at, x = set_slots(F.col(features), isinstance(df.schema[features].dataType, ArrayType))
    rows = reliable_checkpoint(df.select(at.alias("slots"), x.alias("values"), F.col(label).cast("int").alias("label")))
    spark = df.sparkSession

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        shared = spark.sparkContext.broadcast(weights)

        def sums(batches):
            total, loss, n = np.zeros(len(shared.value)), 0.0, 0
            for b in batches:
                slots = b.column("slots")
                loss += _add_gradient(total, shared.value, layers, slots.value_lengths().to_numpy(zero_copy_only=False),
                                      slots.flatten().to_numpy(), b.column("values").flatten().to_numpy(),
                                      b.column("label").to_numpy())
                n += b.num_rows
            yield pa.RecordBatch.from_pydict({"sums": [np.append(total, [loss, n]).tobytes()]})

        parts = rows.mapInArrow(sums, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums))
        total = parts.treeReduce(np.add)
        shared.destroy()
        n = max(total[-1], 1.0)
        return total[-2] / n, total[:-2] / n

    draws = np.random.default_rng(seed)
    start = np.concatenate([draws.uniform(-2.4, 2.4, (n_in + 1) * n_out) / n_in for n_in, n_out in zip(layers, layers[1:])])
    return minimise(evaluate, start, max_iter)
