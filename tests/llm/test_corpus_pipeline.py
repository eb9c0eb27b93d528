"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"
WORDS = "river stone cloud engine paper window garden music copper winter bridge candle".split()


def text(n):
    """Made-up texts that are no near copies of one another."""
    return " ".join(f"{w}{n * 7 + i * n}" for i, w in enumerate(WORDS * 3))


def test_different_documents_that_share_an_id_or_have_none_all_stay(spark):
    rows = [(1, text(1), "a"), (1, text(2), "a"), (None, text(3), "a"), (None, text(4), "b"), (5, text(5), "b"), (4, text(5), "b"), (None, text(5), "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert sorted(kept, key=str) == sorted([r for r in rows if r[1] != text(5) or r[0] == 4], key=str)


def test_one_document_without_an_id_stays_when_other_ids_repeat(spark):
    rows = [(1, text(1), "a"), (1, text(1), "a"), (None, text(3), "a")]
    kept = corpus_pipeline.drop_exact_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.text for r in kept) == sorted([text(1), text(3)])


def test_a_poor_document_takes_no_other_with_its_id_along(spark, monkeypatch, scratch):
    def scored(docs, model, score_col):
        return docs.selectExpr("*", f"IF(text = 'poor', 0.0, 1.0) AS {score_col}")

    monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "add_quality", scored)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(1, "poor", "a"), (1, "good", "a"), (None, "poor", "a"), (None, "fine", "a")], SCHEMA)
    assert sorted(r.text for r in corpus_pipeline.keep_good_documents(spark, docs, scratch).collect()) == ["fine", "good"]


def test_the_mix_takes_documents_as_often_as_it_says(spark):
    rows = [(i if i % 5 else None, text(i), "ab"[i % 3 == 0]) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = [r.text for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect()]
    copies = {r.hash: r.copies for r in corpus_pipeline.mix_sources(docs).collect()}
    hashes = {r.text: r.h for r in docs.select("text", corpus_pipeline.draw_hash("doc_id", "text").alias("h")).collect()}
    assert {t: taken.count(t) for t in hashes} == {t: copies[h] for t, h in hashes.items()} and len(copies) == 60


def test_scores_are_added_to_whole_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (None, "text", None)], SCHEMA)
    assert [tuple(r) for r in corpus_pipeline.add_quality(docs, None).collect()] == [(1, None, "a", 0.5), (None, "text", None, 0.5)]


def test_encoding_and_decoding_share_no_pass(spark, capsys):
    """A pass with both would keep two Python workers for each task."""
    rows = [(1, text(1), "a"), (1, text(1), "a"), (None, text(2), "a"), (3, None, "b"), (4, "", None)]
    encoded = corpus_pipeline.encode_texts(spark, spark.createDataFrame(rows, SCHEMA), "")
    encoded.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    found = encoded.collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert all(bool(r.token_ids) == bool(r.text) for r in found)
