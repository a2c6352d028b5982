"""Sparse logistic regression on probabilistic labels, fitted to a bounded sample of a corpus."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from pixelkin.llm.arrays import to_list_array, to_struct_array, sigmoid
from pixelkin.llm.frames import clean_text, map_texts

_EXAMPLE_TYPE = "struct<columns:array<int>,values:array<float>,label:double>"


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format. Entries may be in any order, and duplicates are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    row_count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.values, self.row_count
        )


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of distinct texts and total bytes in a training sample."""

    texts: int
    size: int


def sample_key_columns(text_col: str) -> list[Column]:
    """Return the ``key`` (text hash) and ``size`` (bytes) columns used by :func:`select_sample_keys`."""
    return [
        xxhash64(clean_text(text_col)).alias("key"),
        octet_length(clean_text(text_col)).alias("size"),
    ]


def select_sample_keys(keys: DataFrame, limit: SampleLimit) -> pa.Table:
    """Select the smallest keys that fit within ``limit``, skipping any text that exceeds it on its own.

    The sample depends only on text content, not on ids, duplicates or partitioning.
    """
    eligible_df = (
        keys.select("key", "size").filter(col("size") <= limit.size).distinct()
    )
    candidates = eligible_df.orderBy("key").limit(limit.texts).toArrow()
    return candidates.filter(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= limit.size
    )


def get_sampled_texts(
    docs: DataFrame, text_col: str, sample_keys: pa.Table
) -> DataFrame:
    """Return one ``text`` row for each key selected by :func:`select_sample_keys`."""
    keyed_df = docs.select(
        clean_text(text_col).alias("text"), *sample_key_columns(text_col)
    )
    sample_keys_df = broadcast(docs.sparkSession.createDataFrame(sample_keys))
    return (
        keyed_df.join(sample_keys_df, ["key", "size"], "left_semi")
        .select("text")
        .distinct()
    )


def collect_examples(
    sample_df: DataFrame, featurize: Callable[[pa.Array], tuple[CooMatrix, np.ndarray]]
) -> tuple[CooMatrix, np.ndarray]:
    """Compute features and labels on the executors for each ``text`` in a bounded sample, then collect them."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        features, labels = featurize(texts)
        order = np.argsort(features.rows, kind="stable")
        return to_struct_array(
            columns=to_list_array(
                features.rows[order],
                len(texts),
                features.columns[order].astype(np.int32),
            ),
            values=to_list_array(
                features.rows[order],
                len(texts),
                features.values[order].astype(np.float32),
            ),
            label=labels,
        )

    example = map_texts("describe_example", "text", encode_batch, _EXAMPLE_TYPE).alias(
        "example"
    )
    examples_df = sample_df.select(xxhash64("text").alias("key"), example)
    table = examples_df.select("key", "example.*").toArrow().sort_by("key")
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        CooMatrix(rows, columns.astype(np.intp), values, len(table)),
        table["label"].to_numpy(),
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a strictly convex ``(value, gradient)`` objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    value, gradient = objective(x)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = history[-1] if history else (None, None)
        direction *= s @ y / (y @ y) if history else 1 / (1 + np.linalg.norm(gradient))
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += (alpha - y @ direction / (s @ y)) * s

        while (expected_decrease := -gradient @ direction) > 1e-9 * (1 + value):
            next_value, next_gradient = objective(x + direction)
            if next_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        history.append((direction, next_gradient - gradient))
        x = x + direction
        value = next_value
        gradient = next_gradient
    return x


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    bias: float

    def probabilities(self, features: CooMatrix) -> np.ndarray:
        return sigmoid(features.times(self.weights) + self.bias)

    def fitted_to(
        self, features: CooMatrix, labels: np.ndarray, penalty: float, steps: int = 60
    ) -> LinearScorer:
        """Fit a new scorer to ``labels`` in [0, 1], using cross-entropy loss and L2 regularisation towards this one.

        The fit is deterministic. Weights of features absent from the training data are unchanged.
        """
        prior = np.append(self.weights, self.bias)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features.times(params[:-1]) + params[-1]
            delta = params - prior
            errors = sigmoid(log_odds) - labels
            weight_gradient = np.bincount(
                features.columns,
                errors[features.rows] * features.values,
                len(self.weights),
            )
            loss = np.logaddexp(0, log_odds).sum() - labels @ log_odds
            return (
                loss + penalty / 2 * delta @ delta,
                np.append(weight_gradient, errors.sum()) + penalty * delta,
            )

        fitted_params = _minimise_lbfgs(objective, prior, steps)
        return LinearScorer(fitted_params[:-1], fitted_params[-1])
