"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_sequences_follow_the_mix_whatever_the_order_of_files(spark, scratch):
    # Each text fills a sequence at once, so the sequences show the order of the documents.
    docs = spark.range(300).selectExpr("id doc_id", "repeat('a ', 4200) text", "IF(id % 3 = 0, 'x', 'y') source")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    want = [r.doc_id for r in mixed.orderBy("mix_order").collect()]
    mixed.repartition(5, "doc_id").write.parquet(f"{scratch}/mix")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch}/mix"), "")
    assert [r.doc_id for r in packed.where("start = 0").orderBy("sequence_id").collect()] == want


def test_texts_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "a clean text", None), (2, "12 + 3", None), (3, None, None), (4, "été", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_the_whole_pipeline_keeps_one_of_each_text(spark, scratch):
    # All texts are made up: 60 different ones, exact and near copies of some, and rows without a word.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = [" ".join(word() for _ in range(80)) for _ in range(60)]
    rows = [*texts, *texts[:10], *[text + " end" for text in texts[10:20]], None, "12 34", ""]
    spark.createDataFrame([(k, text, "en" if k % 2 else None, f"s{k % 3}", len(text or "")) for k, text in enumerate(rows)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(range(60))
    assert packed.where("start = 0").count() == 60


def test_stages_give_nothing_for_nothing(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_texts_are_sent_to_python_once_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, "some words of a text", None, 0.5)],
                                 "doc_id long, text string, lang string, score double")
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert found.schema == docs.schema and found.collect() == docs.collect()
    step = found._jdf.queryExecution().optimizedPlan()
    while step.nodeName() != "MapInArrow":
        step = step.children().head()
    # The text and the label.
    assert step.children().head().schema().catalogString().count("string") == 2
