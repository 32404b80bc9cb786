"""Linear models over hashed byte trigrams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots that trigrams hash to.
SLOTS = 4096
_CHUNK = 1 << 20


def trigram_shares(text: str) -> np.ndarray:
    """How the byte trigrams of a whole text, padded by a space at each end, spread over the slots (sums to 1)."""
    data = np.frombuffer(f" {text}  ".encode(), np.uint8)
    counts = np.zeros(SLOTS, np.int64)
    for k in range(0, len(data) - 2, _CHUNK):
        part = data[k : k + _CHUNK + 2].astype(np.uint32)
        grams = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=SLOTS)
    return (counts / counts.sum()).astype(np.float32)


def balanced_sample(ids: DataFrame, group_col: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of each group: those whose first column has the smallest hashes.

    The choice depends on the rows alone, not on how they are partitioned.
    For limits up to 1,000 Spark drops surplus rows before it shuffles them.
    """
    order = Window.partitionBy(group_col).orderBy(F.xxhash64(ids.columns[0]), ids.columns[0])
    return ids.withColumn("_row", F.row_number().over(order)).filter(F.col("_row") <= limit).drop("_row")


def fit_svm(rows: np.ndarray, positive: np.ndarray, weight: np.ndarray | None = None, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    ``rows`` are square roots of trigram shares, so of length one.
    ``positive`` holds truth values, or how likely each row is positive: a
    row then counts for both sides in that proportion.  The classes weigh
    alike whatever their sizes.  Accelerated gradient descent, fixed steps.
    """
    likely = positive.astype(np.float32)
    n_pos, n_neg = max(likely.sum(), 1e-9), max((1 - likely).sum(), 1e-9)
    pull_up, pull_down = 0.5 * likely / n_pos, 0.5 * (1 - likely) / n_neg
    full = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    w = ahead = np.zeros(full.shape[1], rows.dtype)
    penalty, rate = 1e-4, 0.25
    for step in range(steps):
        margin = full @ ahead
        slope = -2 * pull_up * np.maximum(0, 1 - margin) + 2 * pull_down * np.maximum(0, 1 + margin)
        after = ahead - rate * (full.T @ slope + penalty * ahead)
        ahead, w = after + step / (step + 3) * (after - w), after
    return w
