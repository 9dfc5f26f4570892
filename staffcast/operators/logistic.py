"""Logistic regressions fitted from partial sums.

Many models are fitted at once.  Each Newton step sends the current weights to the tasks; every chunk
of rows returns its gradient and curvature sums, Spark adds them up, and only those sums, whose
number depends on models and inputs but not on rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS, TOLERANCE = 30, 1e-9


def _chunk_sums(weights: np.ndarray):
    width = weights.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, last, y = (batch.column(i).to_numpy() for i in (0, 1, 3))
            x = batch.column(2).flatten().to_numpy().reshape(-1, width)
            for m in range(first.min(), last.max() + 1):
                mine = (first <= m) & (m <= last)
                if not mine.any():
                    continue
                xs = x[mine]
                ps = 1 / (1 + np.exp(-(xs @ weights[m])))
                values = np.concatenate([xs.T @ (y[mine] - ps), ((xs * (ps * (1 - ps))[:, None]).T @ xs).ravel()])
                yield pa.record_batch([pa.array(np.full(len(values), m, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["model", "place", "value"])

    return sums


def fit_logistic(rows: DataFrame, models: int, width: int, penalty: float = 1.0) -> np.ndarray:
    """Weights ``(models, width)`` of models that learn from ``rows(first, last, x, y)``.

    Each row is an example for the models numbered ``first`` to ``last``, so it is kept and read once for
    all of them.
    ``x`` is an array of ``width`` inputs, the first of them 1, and ``y`` is 0 or 1.  The summed log
    loss plus ``penalty / 2`` times the squared weights is least; the first weight is free.  A model
    without rows keeps zero weights.  ``rows`` is read once a step, so pass a written table.
    """
    rows = rows.select(F.col("first").cast("int"), F.col("last").cast("int"), "x", F.col("y").cast("double"))
    weights, ridge = np.zeros((models, width)), penalty * np.eye(width)
    ridge[0, 0] = 1e-9
    for _ in range(MAX_STEPS):
        found = rows.mapInArrow(_chunk_sums(weights), "model int, place int, value double").groupBy("model", "place").agg(F.sum("value").alias("value")).toArrow()
        sums = np.zeros((models, width + width * width))
        sums[found["model"].to_numpy(), found["place"].to_numpy()] = found["value"].to_numpy()
        gradient, curvature = sums[:, :width] - weights @ ridge, sums[:, width:].reshape(models, width, width) + ridge
        step = np.linalg.solve(curvature, gradient[:, :, None])[:, :, 0]
        # A step is cut to a length at which the curvature it was taken from still holds.
        step *= np.minimum(1, 4 / np.maximum(np.abs(step).max(axis=1), 1e-300))[:, None]
        weights = weights + step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
