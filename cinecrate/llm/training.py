"""Bounded, repeatable samples of labelled documents, and logistic regression in NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def crc_fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


# Ranges of hashes by which labels are counted before any of them are sorted.
HASH_RANGES = 1 << 16


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` documents of each label: (text, label).

    ``labels`` holds (doc_id, label); null labels are left out. Documents are
    picked by a hash of their id: labels are counted by ranges of that hash
    first, so only the ranges that fill the sample are sorted, however many
    labels of one kind there are. The picked ids are few by this bound, so
    they are broadcast and no text is shuffled.
    """
    hashed = labels.filter(F.col("label").isNotNull()).select("doc_id", "label", F.xxhash64("doc_id").alias("hash"))
    hashed = hashed.withColumn("range", F.floor(F.col("hash") / ((1 << 64) // HASH_RANGES)).cast("int"))
    earlier = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    needed = (hashed.groupBy("label", "range").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .filter(F.col("before") < per_label).select("label", "range"))
    drawn = Window.partitionBy("label").orderBy("hash", "doc_id")
    picked = (hashed.join(needed, ["label", "range"], "left_semi").withColumn("draw", F.row_number().over(drawn))
              .filter(F.col("draw") <= per_label).select("doc_id", "label"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights (one column per column of ``y``, whose values are -1 or 1) with the least logistic loss on ``x``."""
    weights = ahead = np.zeros((x.shape[1], y.shape[1]), x.dtype)
    # The step that suits the steepest direction, found by a few power iterations.
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(10):
        v = x.T @ (x @ (v / max(np.linalg.norm(v), 1e-12)))
    rate = 1 / (np.linalg.norm(v) / (4 * max(len(x), 1)) * 1.1 + penalty)
    for step in range(steps):
        slope = x.T @ (-y * sigmoid(-y * (x @ ahead))) / max(len(x), 1) + penalty * ahead
        before, weights = weights, (ahead - rate * slope).astype(x.dtype)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights
