"""Rare languages, short benchmark items and columns with clashing names. All
texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelflow.llm import decontamination, language, near_duplicates, sharding
from parcelflow.session import work_path


def test_rare_languages_are_learnt_and_other_scripts_rejected(spark):
    english, german = "the house and the garden with the old tree", "das haus und der garten mit dem alten baum"
    rows = [(f"{english} {k}", "en") for k in range(400)] + [(german, "de")] * 4
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language.learn_languages(labelled, sample_docs=20)
    assert model.identify(german)["lang"] == "de" and model.identify(german)["score"] == 1.0
    assert model.identify("дом и сад со старым деревом")["score"] == 0.0
    assert 0.3 < model.identify(f"{english} дом и сад со старым деревом которое")["score"] < 0.8
    docs = spark.createDataFrame([(k, t, x, "mine") for k, (t, x) in enumerate([*rows, ("这是一个花园", "en"), (None, "en"), ("...", "en")])],
                                 "doc_id long, text string, lang string, _language string")
    kept = language.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("_language = 'mine'").count() == len(rows)


def test_short_items_are_found_inside_texts(spark):
    benchmark = spark.createDataFrame([(1, "What Is That?"), (2, "one two three four five six"), (3, "unseen")], "item_id int, text string")
    texts = ["He asked: what is that? Nobody knew.", "what is it", "what is that?", "zero one two three four five six seven", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 1), (2, 1), (3, 2)}


def test_one_per_group_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", 5), (2, "a b c", 6), (3, "d", 7)], "doc_id long, text string, row int").withColumn("_row", F.lit("x"))
    kept = near_duplicates.keep_one_per_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c", 5, "x"), (3, "d", 7, "x")]


def test_shards_of_rows_with_clashing_columns(spark):
    docs = spark.createDataFrame([(k, f"text {k}", 1, 2, 3) for k in range(50)], "doc_id long, text string, shard int, offset int, part int")
    found = sharding.shard_rows(docs, "doc_id", "text", 4, work_path(spark, "shards"))
    assert sorted(found.columns) == ["doc_id", "shard", "slot", "text"]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(50)) and {r.shard for r in rows} == set(range(4))
