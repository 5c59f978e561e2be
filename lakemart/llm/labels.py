"""Labelled rows for fitting, and the small logistic model that the scorers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
TRAINING_ROWS = 20_000


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, column: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of about ``limit`` labelled rows outside the held-out fold.

    Rows are chosen by a hash of their id, all of them if there are fewer.
    """
    usable = labels.where(F.col(column).isin(0, 1) & ~held_out("doc_id"))
    usable = usable.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    share = limit / max(usable.count(), 1)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(share, 1.0) * 1_000_000)
    return usable.where(chosen)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model, the intercept last, by penalized Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * penalty * max(len(x), 1)
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (labels - p) - ridge @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, gradient)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
