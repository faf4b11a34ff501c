"""Document quality as a Bradley-Terry ranking.

Pairs of a good and a poor document teach the weights: the probability that
one document is preferred is the logistic function of the difference of
their scores, and a score is a weighted sum of text features. All pairs of
labelled documents count: each side is summed up by ranges of its scores, so
one pass over the documents weighs every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrate.llm.text import WINDOW_BYTES, text_bytes, word_hashes
from cinecrate.llm.training import sigmoid
from cinecrate.sources.sinks import stage

# Ranges of scores by which documents are summed up while learning, and their width.
RANGES, WIDTH = 64, 0.5
# Passes over the labelled documents, at most, the drop of the loss that is worth one more, and the
# weight of the penalty on large weights.
PASSES, LEAST_GAIN, PENALTY = 15, 1e-4, 1e-4
# Places where the cut between good and poor may lie, over ten standard deviations of the scores.
CUTS = 4000

BYTE_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*^~=+", b"|<>{}[]\\_", b"!?", b".,;:", b"\n",
              b" \t", bytes(range(128, 256))]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row a text: shares of kinds of bytes, word length, repeated words, and size."""
    data, offsets = text_bytes(texts)
    words, ranges = word_hashes(texts)
    kinds = np.zeros((256, len(BYTE_KINDS)))
    for k, members in enumerate(BYTE_KINDS):
        kinds[list(members), k] = 1
    rows = []
    for start, end, first, last in zip(offsets[:-1], offsets[1:], ranges[:-1], ranges[1:]):
        counts = np.zeros(256)
        for low in range(int(start), int(end), WINDOW_BYTES):
            counts += np.bincount(data[low:min(low + WINDOW_BYTES, int(end))], minlength=256)
        size, n, own = max(int(end - start), 1), max(int(last - first), 1), words[first:last]
        shares = counts @ kinds / size
        same = float((own[1:] == own[:-1]).sum()) / n
        rows.append([*np.sqrt(shares), *shares, min(size / n, 30) / 10, np.sqrt(same), len(np.unique(own)) / n,
                     np.log1p(n) / 10, float(last == first)])
    return np.array(rows).reshape(-1, 2 * len(BYTE_KINDS) + 5)


def summed(rows: DataFrame, measure) -> dict[int, float]:
    """The sums of the numbers that ``measure`` makes of labels and features, by their keys."""
    def measured(batches):
        total = {}
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            for key, part in measure(batch.column(0).to_numpy(), x):
                total[key] = total.get(key, 0) + part
        for key, part in total.items():
            part = np.ravel(part)
            yield pa.RecordBatch.from_arrays([pa.array(key * len(part) + np.arange(len(part))), pa.array(part)], ["k", "part"])

    found = rows.mapInArrow(measured, "k long, part double").groupBy("k").agg(F.sum("part").alias("total")).toArrow()
    return dict(zip(found.column(0).to_pylist(), found.column(1).to_pylist()))


def score_ranges(rows: DataFrame, weights: np.ndarray, middle: float) -> np.ndarray:
    """Number, sums and products of the features by label and range of scores: [label, range, 1 + feature, 1 + feature]."""
    size = len(weights) + 1
    upper = np.triu_indices(size)

    def measure(label, x):
        at = np.clip((x @ weights - middle) / WIDTH + RANGES / 2, 0, RANGES - 1).astype(int) + label * RANGES
        x = np.column_stack([np.ones(len(x)), x])
        return [(int(k), (x[at == k].T @ x[at == k])[upper]) for k in np.unique(at)]

    found = np.zeros((2 * RANGES, len(upper[0])))
    for k, total in summed(rows, measure).items():
        found.flat[k] = total
    square = np.zeros((2 * RANGES, size, size))
    square[:, upper[0], upper[1]] = square[:, upper[1], upper[0]] = found
    return square.reshape(2, RANGES, size, size)


def preference(ranges: np.ndarray, weights: np.ndarray, penalty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a poor document, its slope and its curvature.

    A document counts with the mean score of its range where pairs are weighed.
    """
    poor, good = (side[side[:, 0, 0] > 0] for side in ranges)
    n, m = good[:, 0, 0], poor[:, 0, 0]
    pairs = n.sum() * m.sum()
    ahead = (good[:, 0, 1:] @ weights / n)[:, None] - poor[:, 0, 1:] @ weights / m
    wrong = sigmoid(-ahead)
    bend = wrong * (1 - wrong)
    loss = n @ np.logaddexp(0, -ahead) @ m / pairs + penalty @ weights ** 2 / 2
    slope = (n @ wrong @ poor[:, 0, 1:] - wrong @ m @ good[:, 0, 1:]) / pairs + penalty * weights
    across = good[:, 0, 1:].T @ bend @ poor[:, 0, 1:]
    curve = (np.tensordot(bend @ m, good[:, 1:, 1:], 1) + np.tensordot(n @ bend, poor[:, 1:, 1:], 1) - across - across.T) / pairs
    return float(loss), slope, curve + np.diag(penalty)


def learned_ranking(rows: DataFrame, width: int) -> tuple[np.ndarray | None, float, float]:
    """Weights of the features, the cut between good and poor, and the spread of the scores, from all (label, features)."""
    weights = np.zeros(width)
    ranges = score_ranges(rows, weights, 0.0)
    if not ranges[:, :, 0, 0].sum(1).all():
        return None, 0.0, 1.0
    n, *sums = ranges.sum((0, 1))[0]
    mean = np.array(sums) / n
    covariance = ranges.sum((0, 1))[1:, 1:] / n - np.outer(mean, mean)
    penalty = PENALTY * np.maximum(np.diag(covariance), 1e-6)
    least, best, step = np.inf, weights, weights
    for _ in range(PASSES):
        loss, slope, curve = preference(ranges, weights, penalty)
        if loss <= least:
            gain = least - loss
            least, best, step = loss, weights, -np.linalg.solve(curve, slope)
            if gain < LEAST_GAIN:
                break
        else:  # too far: go half the way
            step = step / 2
        # Sums differ in their last digits by the order of tasks; rounded weights do not.
        weights = np.round(best + step, 9)
        ranges = score_ranges(rows, weights, mean @ weights)
    middle, deviation = float(mean @ best), float(np.sqrt(max(best @ covariance @ best, 0))) + 1e-9

    def measure(label, x):
        at = np.clip(((x @ best - middle) / deviation / 10 + 0.5) * CUTS, 0, CUTS - 1).astype(int) + label * CUTS
        return [(int(k), float(n)) for k, n in zip(*np.unique(at, return_counts=True))]

    counts = np.zeros(2 * CUTS)
    for k, total in summed(rows, measure).items():
        counts[k] = total
    poor, good = (np.concatenate([[0], side.cumsum()]) / side.sum() for side in counts.reshape(2, CUTS))
    wrong = good + 1 - poor
    cut = middle + (np.flatnonzero(np.isclose(wrong, wrong.min())).mean() / CUTS - 0.5) * 10 * deviation
    return best, float(cut), deviation / 4


def rank_quality(docs: DataFrame, labels: DataFrame, keep: str = "doc_id") -> DataFrame:
    """A quality score of every whole text: the column ``keep``, score, predicted.

    ``docs`` needs doc_id and text; ``labels`` holds
    (doc_id, label) with 1 for good and 0 for poor documents; other labels
    are ignored. All labelled documents teach the ranking; scores see nothing
    but the text. The cut between good and poor is where the shares of good
    documents below and of poor ones above are least in sum; score (0 to 1) is
    0.5 there and predicted is 1 from there on. Null and
    empty texts are scored like any other. Without documents of both labels
    every score is 0.5. Further columns are ignored; an empty table gives no rows.
    """
    def measure(batches):
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                rows = text_features(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.float64()))],
                    ["doc_id", "features"])

    # Texts stay where they are: only their features meet the labels.
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, features array<double>")
    taught = labels.filter("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    weights, cut, spread = learned_ranking(
        stage(features.join(taught, "doc_id").select("label", "features"), "quality_features"), 2 * len(BYTE_KINDS) + 5)

    def score(batches):
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                scores = np.full(len(part), 0.5)
                if weights is not None:
                    scores = sigmoid((text_features(part.column(1)) @ weights - cut) / spread)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    [keep, "score", "predicted"])

    rows = docs.select(keep, "text")
    return rows.mapInArrow(score, T.StructType([
        rows.schema[keep], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))
