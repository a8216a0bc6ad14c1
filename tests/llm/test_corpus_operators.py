"""Corpus operators against brute force, exact round trips and odd rows. All
texts, pages and insults here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from parcelflow.llm import (
    bpe,
    components,
    decontamination,
    language,
    licenses,
    near_duplicates,
    quality,
    sharding,
    toxicity,
    vector_search,
    warc,
)
from parcelflow.session import work_path

DOCS = "doc_id long, text string, note string"
PAGES = "page_id long, url string, html string"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(count)]


def docs_frame(spark, texts):
    return spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], DOCS)


ODD_TEXTS = [None, "", " \n\t", "one", "one", "...", "é ü 漢字", "x" * 20_000, "a b c d e f " * 3_000]


def test_language_of_mixed_and_odd_texts(spark):
    english = "the house and the garden with the old tree that was there"
    german = "das haus und der garten mit dem alten baum der dort nicht war"
    russian = "дом и сад со старым деревом которое там было"
    rows = [(x, lang) for lang, x in (("en", english), ("de", german), ("ru", russian)) for _ in range(5)]
    model = language.learn_languages(spark.createDataFrame([*rows, (None, "en"), ("abc", None)], "text string, lang string"))
    assert [model.identify(x)["lang"] for x in (english, german, russian)] == ["en", "de", "ru"]
    mixed = model.identify(f"{english} {english}. {german} {german}")
    assert [s["lang"] for s in mixed["spans"]] == ["en", "de"]
    found = docs_frame(spark, ODD_TEXTS).select("text", language.identify_language(F.col("text"), model).alias("f")).collect()
    assert all((r.f.lang == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
    assert all(0 <= r.f.score <= 1 for r in found)


def test_viterbi_matches_trying_every_path():
    pick = np.random.default_rng(3)
    for _ in range(30):
        scores = pick.normal(0, 3, (6, 2))
        value = lambda path, s=scores: sum(s[t, x] for t, x in enumerate(path)) - 4 * sum(np.diff(path) != 0)
        best = max(value([(n >> t) & 1 for t in range(6)]) for n in range(64))
        assert value(language.best_path(scores, 4.0)) == pytest.approx(best)


def test_grammar_weighs_clauses_by_context():
    model = toxicity.ToxicityModel({"idiot": 4.0}, {})
    aimed, plain = model.clause_score("you are an idiot"), model.clause_score("what an idiot")
    assert aimed > plain > model.clause_score("they said it was an idiot") > model.clause_score("not an idiot") > 0
    assert model.clause_score("a lovely day") == 0


def test_toxicity_is_learnt_from_labels(spark):
    rows = [(" ".join([*words(k, 30), *(["gromful", "gromfist"] if k % 3 == 0 else [])]), int(k % 3 == 0)) for k in range(120)]
    labelled = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int")
    model = toxicity.learn_toxicity(labelled.repartition(300))  # most partitions are empty
    assert model.score("that gromful gromling thing") > 0.5 > model.score("a kind thing") == model.score(None)
    scored = docs_frame(spark, ODD_TEXTS).select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in scored)


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(5)
    texts = [*ODD_TEXTS, "a<|endoftext|> b", "two  blanks   here \n\n x", "I'll don't", *(
        "".join(chr(pick.choice([pick.randrange(32, 127), 32, 10, pick.randrange(0x80, 0x3000), pick.randrange(0x1F300, 0x1F600)]))
                for _ in range(pick.randrange(50))) for _ in range(300))]
    known = Tokenizer.from_file(path)
    encoded = bpe.tokenised(docs_frame(spark, texts), path)
    rows = encoded.select("*", bpe.decode(F.col("ids"), path).alias("back")).collect()
    for row in rows:
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert row.back == known.decode(ids, skip_special_tokens=False) == (row.text or "")


def brute_groups(texts):
    sets, group = [], list(range(len(texts)))
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return [(k, len(sets[k]), group[k]) for k in range(len(texts))]


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(7)
    texts = [*ODD_TEXTS, "ONE", "É", "é"]
    shared = words(99, 25)
    for family in range(6):
        base = words(family, 60)
        for _ in range(10):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(60)] = pick.choice("xyz")
            texts.append(" ".join(copy))
    texts += [" ".join([*shared, *words(200 + k, 1 + k % 9)]) for k in range(40)]
    found = near_duplicates.near_duplicate_groups(docs_frame(spark, texts))
    assert sorted(map(tuple, found.collect())) == brute_groups(texts)
    assert near_duplicates.near_duplicate_groups(docs_frame(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, components.connected_components(edges).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_leaks_are_found_in_any_order(spark):
    item = words(1, 40)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id int, text string")
    rest = words(2, 50)
    texts = [*ODD_TEXTS, " ".join([*rest, *item, *rest]), " ".join([*item[20:], *rest, *item[:20]]).upper(), " ".join([*rest, *item[:12]])]
    docs = docs_frame(spark, texts).union(spark.createDataFrame([(None, "a text without an id", "kept")], DOCS))
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(len(ODD_TEXTS), 1): 1.0, (len(ODD_TEXTS) + 1, 1): 1.0}


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = [*ODD_TEXTS, *[" ".join(words(k, 1 + k % 40)) for k in range(600)], *["the same text again"] * 500]
    rows = sharding.shard_rows(docs_frame(spark, texts), "doc_id", "text", 4, work_path(spark, "shards")).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == list(enumerate(texts))
    sizes = [sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * 36_001
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    empty = docs_frame(spark, texts).limit(0)
    assert sharding.shard_rows(empty, "doc_id", "text", 4, work_path(spark, "shards")).count() == 0


def test_archives_round_trip(spark):
    page = "<p>" + "made up " * 200
    pages = [(1, "http://a", page), (2, "http://b\r\nx", page), (3, None, None), (4, "u", ""), (5, "v", "short"), (6, "v", "short"), (7, "w", "é" * 900)]
    folder = work_path(spark, "archives")
    index = warc.write_archives(spark.createDataFrame(pages, PAGES), folder)
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    assert sorted(rows) == [p for p, _, _ in pages]
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert rows[page_id].payload == (None if page_id == 1 else payload)
    assert (rows[1].record_type, rows[1].refers_to, rows[2].record_type) == ("revisit", 2, "response")
    archive = index.first().archive.removeprefix("file:")
    with open(archive, "rb") as file:  # any reader can unpack the whole file
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().startswith(b"WARC/1.1")


def test_archives_hold_pages_without_an_id_of_their_own(spark, tmp_path):
    one, other, third = ("<p>" + f"made up {k} " * 200 for k in "abc")
    large = 2 ** 60 + 1
    pages = [(1, "a", one), (1, "a", other), (large, "b", one), (4, "c", third), (4, "c", third), (4, "c", third), (None, "d", "no id"),
             (None, "e", other), (None, "f", None)]
    spark.createDataFrame(pages, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    numbered = warc.read_records(warc.write_archives(spark.createDataFrame(pages, PAGES), work_path(spark, "archives")))
    for found in (numbered.withColumn("payload_digest", F.coalesce(F.sha1("payload"), "payload_digest")), warc.page_archives(spark, str(tmp_path))):
        rows = found.collect()
        digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
        assert sorted((str(r.page_id), r.payload_digest) for r in rows) == sorted((str(k), digest(html)) for k, _, html in pages)
        for html, page_id, copies in ((one, large, 2), (other, 1, 2), (third, 4, 3)):
            same = [r for r in rows if r.payload_digest == digest(html)]
            assert [r.page_id for r in same if r.record_type == "response"] == [page_id]
            assert [r.refers_to for r in same if r.record_type == "revisit"] == [page_id] * (copies - 1)


def test_vector_search_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    vectors = [*pick.integers(-60, 60, (300, 8)).tolist(), *[[5] * 8] * 9, [], [1, 2], [0] * 8]
    frame = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<long>")
    found = vector_search.search(vector_search.build_index(frame, "id", "v"), frame.where("id % 10 = 0"), "id", "v", 5).collect()
    dense = np.array([v + [0] * (8 - len(v)) for v in vectors])
    for q in range(0, len(vectors), 10):
        best = sorted((-int(dense[q] @ dense[k]), k) for k in range(len(vectors)) if k != q)[:5]
        assert [(r.rank, -r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [(n + 1, *b) for n, b in enumerate(best)]


def test_licences_match_in_other_spellings(spark):
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license string, body string")
    mit = "Copyright (c) 2020 Somebody\n\n" + licenses.KNOWN_TEXTS[2][1].upper().replace(", ", " ,\n")
    texts = [*ODD_TEXTS, mit, "Some text.\nreleased under the MIT licence\nmore", "We talk about the MIT License here."]
    found = licenses.scan_licenses(docs_frame(spark, texts), known).collect()
    at = len(ODD_TEXTS)
    assert sorted(map(tuple, found)) == [(at, "MIT", True, 0), (at + 1, "MIT", False, 1)]


def test_licence_texts_are_found_inside_documents(spark):
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license string, body string")
    mit = textwrap.fill(licenses.KNOWN_TEXTS[2][1], 50)
    prose = " ".join(words(1, 40))
    texts = [f"{prose}\nCopyright (c) 2020 Somebody\n\n{mit}\n{prose}\n{mit} {prose}", mit[:-20] + prose]
    expected = [(0, "MIT", False, 2)]
    published = Path("/usr/share/common-licenses")
    for name, license in (("Apache-2.0", "Apache-2.0"), ("BSD", "BSD-3-Clause"), ("GPL-2", "GPL-2.0"), ("GPL-3", "GPL-3.0"), ("LGPL-2.1", "LGPL-2.1"), ("MPL-2.0", "MPL-2.0")):
        if (published / name).exists():
            text = (published / name).read_text()
            expected += [(len(texts), license, True, 0), (len(texts) + 1, license, False, 1)]
            texts += [text, f"{prose}\n{textwrap.fill(text, 60)}\n{prose}"]
    found = licenses.scan_licenses(docs_frame(spark, texts), known).where("license != 'All-rights-reserved'").collect()
    assert sorted(map(tuple, found)) == expected


def test_resampling_prefers_the_target_and_keeps_the_exact_share(spark):
    good, junk = words(1, 50), words(2, 50)
    texts = [" ".join(random.Random(k).choices(good if k % 2 else junk, k=60)) for k in range(200)]
    docs = docs_frame(spark, texts)
    kept = quality.resample(docs, docs.where("doc_id % 2 = 1"), 0.5).collect()
    assert len(kept) == 100 and sum(r.doc_id % 2 for r in kept) >= 98
    assert quality.resample(docs_frame(spark, ODD_TEXTS), docs, 1.0).count() == len(ODD_TEXTS)


@pytest.mark.parametrize("k", [1, 37, 999, 1000, 2500])
def test_highest_equals_sorting(spark, k, monkeypatch):
    monkeypatch.setattr(quality, "LAST_ROWS", 20)
    rows = [(i, float(int(random.Random(i).gauss(0, 20)))) for i in range(1500)]
    found = quality.highest(spark.createDataFrame(rows, "id long, s double"), "s", "id", k).collect()
    assert sorted(map(tuple, found)) == sorted(sorted(rows, key=lambda r: (-r[1], r[0]))[:k])


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, small_dir)
    assert set(docs.columns) < set(kept.columns)
    assert 0.5 * docs.count() < kept.count() < docs.count()


def test_pipeline_stages_tell_rows_apart_without_ids(spark, tmp_path):
    item = " ".join(words(1, 40))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    a, b, c, d = (" ".join(words(k, 30)) for k in range(2, 6))
    rows = [(None, a), (None, b), (3, b), (4, c), (4, c), (4, d), (4, f"{a} {item}"), (None, f"{b} {item}")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], DOCS)
    kept = near_duplicates.keep_one_per_group(spark, docs, str(tmp_path))
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        str(Row(doc_id=k, text=t)) for k, t in [rows[0], *rows[2:4], *rows[5:]])
    clean = decontamination.drop_leaks(spark, kept, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([a, b, c, d])
