"""Language, quality and toxicity: accuracy on documents that were held out from learning."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinecrate.llm import jobs
from cinecrate.llm.language_id import codewords, decoded, identify_languages
from cinecrate.llm.quality_ranking import preference, rank_quality, score_ranges
from cinecrate.llm.toxicity import COST, maximal_segments, score_toxicity, word_scores
from cinecrate.llm.training import labelled_sample
from cinecrate.sources.readers import read_table
from tests.conftest import data_dir

ODD_TEXTS = [(1, None), (2, ""), (3, "1234 !!"), (4, "\n"), (5, "x" * 300_000), (6, "a b " * 100_000)]


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_languages_of_held_out_documents(spark, tables):
    found = jobs.document_languages(spark, tables).join(read_table(spark, tables, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.filter("held_out").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("job, label", [(jobs.ranked_documents, "quality"), (jobs.toxic_documents, "toxic")])
def test_labels_of_held_out_documents(spark, tables, job, label):
    labels = read_table(spark, tables, "labels").select("doc_id", F.col(label).alias("label"))
    rows = job(spark, tables).filter("held_out").join(labels, "doc_id").collect()
    right = {side: np.mean([r.predicted == side for r in rows if r.label == side]) for side in (0, 1)}
    assert len(rows) > 50 and min(right.values()) > 0.8
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)


def test_texts_without_letters_and_without_teachers(make_docs, documents):
    odd = make_docs(ODD_TEXTS)
    both = odd.select(documents.columns[:4]).union(documents.select(documents.columns[:4]).filter("doc_id > 10"))
    found = {r.doc_id: r for r in identify_languages(both, F.col("doc_id") > 10).collect()}
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (1, 2, 3, 4))
    assert found[5].lang_pred != "und" and found[6].lang_pred != "und"
    assert {r.lang_pred for r in identify_languages(odd, F.lit(False)).collect()} == {"und"}
    assert identify_languages(odd.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("judge, neutral", [(rank_quality, 1), (score_toxicity, 0)])
def test_odd_texts_and_labels(spark, make_docs, documents, small, judge, neutral):
    odd = make_docs(ODD_TEXTS)
    kind = "quality" if judge is rank_quality else "toxic"
    labels = read_table(spark, small, "labels").select("doc_id", F.col(kind).alias("label")).union(
        spark.createDataFrame([(1, None), (2, 7)], "doc_id long, label int"))
    both = odd.select("doc_id", "text").union(documents.select("doc_id", "text").filter("doc_id > 10"))
    rows = judge(both, labels.filter("doc_id > 10 OR label IS NULL OR label = 7")).collect()
    assert len(rows) == both.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.predicted for r in judge(odd, labels.limit(0)).collect()} == {neutral}
    assert judge(odd.limit(0), labels.limit(0)).count() == 0
    if judge is score_toxicity:
        assert all(r.score < 0.5 for r in rows if r.doc_id in (1, 2, 4))


def test_a_few_wrong_bits_do_not_change_the_language():
    codes = codewords(12)
    outputs = 3 * codes.copy()
    outputs[:, :3] *= -1
    assert decoded(outputs, codes)[0].tolist() == list(range(12))
    assert len({tuple(c) for c in codewords(5)}) == 5 and codewords(1).shape == (1, 0)


def test_every_word_has_a_score_of_its_own(spark):
    """Made-up words: 70,000 seen in toxic text only, one in clean text only, and one in both alike."""
    rows = [(" ".join(f"bad{i}" for i in range(70_000)) + " both" * 30_000, 1),
            ("plain " * 200_000 + "both " * 60_000, 0)]
    words, scores = word_scores(spark.createDataFrame(rows, "text string, label int"))
    assert len(words) == 70_002 and (scores > 0).sum() == 70_000 and (words[1:] > words[:-1]).all()
    assert scores.min() < -COST and -COST < np.sort(scores)[1] < 0


def test_samples_are_the_first_by_hash(spark):
    """Labels of very unequal number: the sample is that of sorting them all."""
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", F.expr("CASE WHEN doc_id % 500 = 0 THEN 1 WHEN doc_id % 7 > 0 THEN 0 END").alias("label"))
    found = {(int(r.text), r.label) for r in labelled_sample(docs, labels, 300).collect()}
    ranked = labels.orderBy(F.xxhash64("doc_id")).collect()
    assert found == {(r.doc_id, side) for side in (0, 1) for r in [r for r in ranked if r.label == side][:300]}


def test_every_labelled_document_teaches_quality(spark):
    """Made-up texts: the first 5,000 documents of each label by hash are alike, only the others tell the labels apart."""
    rows = spark.range(12_000).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS label", "xxhash64(id) AS hash")
    rows = rows.selectExpr("*", "row_number() OVER (PARTITION BY label ORDER BY hash) AS place").selectExpr(
        "doc_id", "label", "CASE WHEN place <= 5000 THEN 'one text' WHEN label = 1 THEN 'good words' ELSE '12 34 ##' END AS text")
    found = rank_quality(rows, rows).join(rows, "doc_id").groupBy("text").agg(F.min("score"), F.max("score")).collect()
    scores = {r[0]: r[1] for r in found if r[1] == r[2]}
    assert len(scores) == 3 and scores["good words"] > scores["one text"] > scores["12 34 ##"]


def test_ranges_of_scores_weigh_all_pairs(spark):
    draw = np.random.default_rng(3)
    x, label, weights = draw.normal(size=(400, 3)), np.arange(400) % 3 // 2, np.array([1.0, -0.5, 0.2])
    rows = spark.createDataFrame([(int(k), v.tolist()) for k, v in zip(label, x)], "label int, features array<double>")
    loss, slope, curve = preference(score_ranges(rows, weights, 0.0), weights, np.zeros(3))
    apart = (x[label == 1][:, None] - x[label == 0]).reshape(-1, 3)
    wrong = 1 / (1 + np.exp(apart @ weights))
    assert loss == pytest.approx(-np.log(1 - wrong).mean(), rel=0.01)
    assert slope == pytest.approx(-(wrong @ apart) / len(apart), abs=0.01)
    assert curve == pytest.approx((apart.T * wrong * (1 - wrong)) @ apart / len(apart), abs=0.01)


def test_segments_are_maximal():
    """Checks every small sequence against the definition: best sums first, then what is left beside them."""
    def definition(scores, low, high):
        spans = [(sum(scores[i:j]), i - j, i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
        best = max(spans, key=lambda x: (x[0], x[1], -x[2]), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return definition(scores, low, i) + [(i, j, best[0])] + definition(scores, j, high)

    for scores in itertools.product((-2, -1, 1, 3), repeat=6):
        assert maximal_segments(np.array(scores, float)) == definition(scores, 0, len(scores)), scores
