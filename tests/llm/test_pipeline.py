"""Stages of the corpus pipeline on small invented rows."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import drop_benchmark_passages, drop_toxic, keep_known_languages, keep_one_of_each_group

TEXTS = ["the house and the garden", "das haus und der garten", "", None]


@pytest.mark.parametrize("labels", [[], [(99, 1)], [(0, None)], [(0, 1)], [(0, 0), (1, 1)]])
def test_toxicity_stage_keeps_documents_without_enough_labels(spark, tmp_path, labels):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert drop_toxic(spark, docs, str(tmp_path)).count() == len(TEXTS)


def test_toxicity_stage_keeps_documents_when_only_toxic_ones_are_labelled(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"the house number {i}") for i in range(60)], "doc_id long, text string")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert drop_toxic(spark, docs, str(tmp_path)).count() == 60


def test_language_stage_keeps_unlabelled_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(TEXTS)], "doc_id long, text string, lang string")
    assert keep_known_languages(spark, docs, str(tmp_path)).count() == len(TEXTS)


def corpus(spark, folder):
    """Made-up documents with copies, benchmark passages, insults, gibberish and odd rows; returns the ids that should stay."""
    rng = random.Random(4)
    english = [a + b for a in "the and house garden river bridge water light under over".split() for b in ("", "s", "ly", "ing")]
    clean = {i: " ".join(rng.choices(english, k=60)) for i in range(120)}
    item = " ".join(rng.choices(english, k=40))
    bad = {
        200: clean[5], 201: clean[5].upper(), 202: clean[7] + " end",  # copies of documents with smaller ids
        210: clean[8][:150] + " " + item + " " + clean[9][:150],  # a benchmark item
        230: "9823 ## 11 !!", 231: "", 232: None,  # in no language
        233: "zqxj vkqz xxqj jqzv qqxz kzqj vvxq zzkj",
    }
    toxic = {300 + i: clean[i] + " zorgblat zorgblat" for i in range(60)}
    rows = [(i, text, "en" if i < 200 else None, "web") for i, text in (clean | bad | toxic | {400: "ok"}).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0) for i in range(100)] + [(i, 1) for i in list(toxic)[:50]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return set(clean) | {400}


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    expected = corpus(spark, str(tmp_path))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == expected
    filled = {}
    for r in packed:
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], 0) + r["length"]
    assert max(filled.values()) <= 2048


def test_one_document_of_each_group_stays(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(3, text), (1, text + " x"), (2, "other words"), (4, None), (5, ""), (6, "other words")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in keep_one_of_each_group(spark, docs, str(tmp_path)).collect()) == [1, 2, 4, 5]


def test_benchmark_stage_keeps_all_without_items(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert drop_benchmark_passages(spark, docs, str(tmp_path)).count() == len(TEXTS)
