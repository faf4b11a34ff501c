"""Toxic passages by maximal scoring segments.

Every word has a log-odds score: how much likelier it is in toxic than in
clean documents. The segments of a text whose scores sum highest are its
suspicious passages (all of them are found in one pass, after Ruzzo and
Tompa), and extreme-value statistics tell how unlikely a segment of that
score is in a clean text of that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrate.llm.text import word_hashes
from cinecrate.llm.training import labelled_sample, sigmoid
from cinecrate.sources.sinks import stage

# Documents of each label that teach the words and the statistics.
TRAINING_DOCS = 10_000
# Strength of the Dirichlet prior, in occurrences per word: how much evidence moves a word off the common mean.
PRIOR = 2.0

# What every word costs: a passage must hold enough evidence for its length.
COST = 1.0

PASSAGES = "passages array<struct<start:int,end:int,score:double>>"


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence of numbers, in order, in linear time."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple] = []  # start, end, sum before, sum after, nearest earlier one with a smaller sum before
    for at in np.flatnonzero(scores > 0):
        start, end, before, after = int(at), int(at) + 1, total[at], total[at + 1]
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                found.append((start, end, before, after, k))
                break
            start, _, before, _, earlier = found[k]
            del found[k:]
            k = earlier
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


def word_scores(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every word of the sample, as ascending hashes, with its log-odds less COST: below -COST it speaks for clean text."""
    def count(batches):
        for batch in batches:
            words, ranges = word_hashes(batch.column(0))
            toxic = np.repeat(batch.column(1).to_numpy(), np.diff(ranges)) == 1
            found, at = np.unique(words, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.bincount(at[toxic], minlength=len(found)).astype(np.int64)),
                 pa.array(np.bincount(at[~toxic], minlength=len(found)).astype(np.int64))], ["word", "toxic", "clean"])

    counts = stage(sample.mapInArrow(count, "word long, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word_labels")
    toxic, clean = (n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0)
    share = toxic / (toxic + clean)
    odds = F.log((F.col("toxic") + PRIOR * share) / (F.col("clean") + PRIOR * (1 - share))) - float(np.log(toxic / clean))
    found = counts.select("word", (odds - COST).alias("score")).toArrow()
    words = found.column(0).to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found.column(1).to_numpy()[order]


def text_segments(texts: pa.Array, words: np.ndarray, scores: np.ndarray) -> list[tuple[int, list]]:
    """Each text's number of words and its maximal scoring segments; words without a score cost COST."""
    found, ranges = word_hashes(texts)
    each = np.full(len(found), -COST)
    if len(words):
        at = np.minimum(np.searchsorted(words, found), len(words) - 1)
        each = np.where(words[at] == found, scores[at], each)
    return [(int(last - first), maximal_segments(each[first:last])) for first, last in zip(ranges[:-1], ranges[1:])]


def evidence(words: int, segments: list, rate: float, decay: float) -> tuple[float, list]:
    """How strongly a text's segments speak against chance, and those expected less than once in clean text.

    In ``words`` words of clean text, rate * words * exp(-decay * score)
    segments of at least a score are expected; each segment counts with minus
    the logarithm of that number.
    """
    base = np.log(rate * max(words, 1))
    values = [(segment, decay * segment[2] - base) for segment in segments]
    rare = [(segment, value) for segment, value in values if value > 0]
    best = max((value for _, value in values), default=min(-base, 0.0))
    return (sum(value for _, value in rare) if rare else best), [segment for segment, _ in rare]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every whole text: (doc_id, score, predicted, passages).

    ``docs`` needs doc_id and text; ``labels`` holds
    (doc_id, label) with 1 for toxic and 0 for clean documents; other labels
    are ignored. Up to TRAINING_DOCS documents of each label teach the words
    (three quarters) and the statistics (one quarter); scores see nothing but
    the text. score (0 to 1) is 0.5 where both kinds of error are fewest, and
    predicted is 1 from there on. passages lists every segment that clean text
    of that length would hold less than once, as word positions (end
    exclusive) with its summed log-odds. Null and empty texts have no passage and a
    score below 0.5. Without documents of both labels no text is toxic.
    Further columns are ignored; an empty table gives no rows.
    """
    sample = labelled_sample(docs, labels.filter("label IN (0, 1)").select("doc_id", F.col("label").cast("int")),
                             TRAINING_DOCS)
    sample = stage(sample.withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(4)) == 0), "toxicity_sample")
    words, scores = word_scores(sample.filter("NOT calibrates OR calibrates IS NULL").select("text", "label"))

    def measure(batches):
        for batch in batches:
            rows = text_segments(batch.column(0), words, scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([[s[2] for s in found] for _, found in rows], pa.list_(pa.float64()))], ["label", "n", "found"])

    seen = [r.asDict() for r in sample.filter("calibrates").select("text", "label")
            .mapInArrow(measure, "label int, n long, found array<double>").orderBy("label", "n", "found").collect()]
    clean = [x for r in seen if r["label"] == 0 for x in r["found"]]
    # Scores of segments in clean text fall off exponentially; one made-up segment keeps the rate above 0.
    rate = (len(clean) + 1) / (sum(r["n"] for r in seen if r["label"] == 0) + 1)
    decay = (len(clean) + 1) / (sum(clean) + 1)
    values = np.array([evidence(r["n"], [(0, 0, x) for x in r["found"]], rate, decay)[0] for r in seen])
    toxic = np.array([r["label"] == 1 for r in seen], bool)
    cut = 3.0
    if toxic.any() and not toxic.all():
        steps = np.linspace(0.5, 20, 79)
        wrong = [(values[toxic] < s).mean() + (values[~toxic] >= s).mean() for s in steps]
        cut = float(np.median(steps[np.isclose(wrong, min(wrong))]))

    def judge(batches):
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                rows = [evidence(n, found, rate, decay) for n, found in text_segments(part.column(1), words, scores)]
                score = sigmoid(np.array([value for value, _ in rows]) - cut)
                passages = [[dict(start=a, end=b, score=s) for a, b, s in found] for _, found in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                     pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                            ("score", pa.float64())])))],
                    ["doc_id", "score", "predicted", "passages"])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id long, score double, predicted int, {PASSAGES}")
