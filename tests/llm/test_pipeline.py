"""Stages of the corpus pipeline."""

import corpus_pipeline


def test_one_document_of_each_group_of_copies_stays(spark, make_docs):
    rows = [(4, "a b c"), (4, "a b c"), (9, "A b c"), (None, "a b c"), (None, "x y"), (None, "x y"), (None, "X y"), (5, "z")]
    docs = make_docs(rows)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [(0, "x y"), (4, "a b c"), (5, "z")]


def test_quality_stage_drops_poor_documents_with_or_without_an_id(spark, make_docs, tmp_path):
    """Made-up texts: sentences, and runs of symbols."""
    rows = [(k, f"A plain sentence about topic {k}, which ends here." if k % 2 else "#@ 99 || %% " * (3 + k % 5)) for k in range(80)]
    spark.createDataFrame([(k, k % 2, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = make_docs([(k if k < 70 else None, text) for k, text in rows])
    kept = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(text for k, text in rows if k % 2)
