"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit looks at
the byte trigrams of a text; the language whose codeword costs the least
logistic loss against all classifiers' outputs wins, so a few wrong bits do no harm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrate.llm.text import gram_counts
from cinecrate.llm.training import labelled_sample, logistic_weights

GRAM_BITS = 11
# Documents that the classifiers learn from, shared evenly by the languages.
TRAINING_DOCS = 4000
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language: every split for up to seven, else random splits."""
    if languages < 8:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
    else:
        bits = np.random.default_rng(7).integers(0, 2, (languages, 16 + 8 * int(np.ceil(np.log2(languages)))))
    return 2.0 * bits - 1


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Square roots of each text's trigram shares, one row of length 1 a text."""
    rows = [np.sqrt(c / max(c.sum(), 1)) for c in gram_counts(texts, GRAM_BITS)]
    return np.array(rows, np.float32).reshape(-1, 1 << GRAM_BITS)


def decoded(outputs: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of classifier outputs: the best codeword, its share of belief, and its lead over the next."""
    loss = np.logaddexp(0, -codes[None] * outputs[:, None]).sum(2)
    belief = np.exp(loss.min(1, keepdims=True) - loss)
    belief /= belief.sum(1, keepdims=True)
    ordered = np.sort(belief, axis=1)
    lead = ordered[:, -1] - (ordered[:, -2] if belief.shape[1] > 1 else 0)
    return loss.argmin(1), belief.max(1), lead


def identify_languages(docs: DataFrame, learn_from: Column, least_lead: float = 0.5) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score, ambiguous).

    ``docs`` needs doc_id, text and lang. The classifiers
    learn from up to TRAINING_DOCS documents for which ``learn_from`` holds
    and lang is not null; predictions see nothing but the text. score (0 to 1)
    is the belief in the predicted language; ambiguous marks those that lead
    the next one by less than ``least_lead``. Null texts and texts without a
    letter give 'und' with score 0, as all do when there is nothing to learn
    from. Further columns are ignored; an empty table gives no rows.
    """
    taught = docs.filter(learn_from & F.col("lang").isNotNull())
    names = sorted(r[0] for r in taught.select("lang").distinct().collect())
    sample = labelled_sample(docs, taught.select("doc_id", F.col("lang").alias("label")),
                             max(TRAINING_DOCS // max(len(names), 1), 20))

    def features(batches):
        for batch in batches:
            rows = trigram_features(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             ["label", "features"])

    found = sample.mapInArrow(features, "label string, features binary").orderBy("label", "features").toArrow()
    codes = codewords(len(names))
    x = np.frombuffer(b"".join(found.column(1).to_pylist()), np.float32).reshape(-1, 1 << GRAM_BITS)
    order = {name: k for k, name in enumerate(names)}
    y = codes[[order[label] for label in found.column(0).to_pylist()]].astype(np.float32) if names else np.zeros((0, 0))
    weights = logistic_weights(x, y, 1e-5) if names else None

    def predict(batches):
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                n = len(part)
                known = pc.fill_null(pc.match_substring_regex(part.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
                best, score, lead = np.zeros(n, int), np.zeros(n), np.zeros(n)
                if names:
                    best, score, lead = decoded(trigram_features(part.column(1)) @ weights, codes)
                else:
                    known = np.zeros(n, bool)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, score, 0.0)), pa.array(known & (lead < least_lead))],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
