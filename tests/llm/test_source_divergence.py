"""Word use per source, compared with a plain count over all documents. All texts
are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelflow.llm.source_divergence import document_source_divergence, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, min_docs=10, top=10):
    """Every source against every other, term by term."""
    uses, docs = {}, Counter()
    for lang, source, text in ((x or "" for x in row) for row in rows):
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text))
        uses.setdefault((lang, source), Counter()).update(terms)
        docs.update((lang, t) for t in set(terms))
    found = set()
    utf8 = lambda x: (-x[0], x[1].encode())
    for lang in {a for a, _ in uses}:
        kept = [t for a, t in docs if a == lang and docs[a, t] >= min_docs]
        groups = {s: c for (a, s), c in uses.items() if a == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, own in p.items():
            pairs = sorted(((sum(gap(own[t], p[o][t]) for t in kept), o) for o in p if o != s), key=utf8)
            terms = sorted(((gap(own[t], q[t]), t) for t in kept if groups[s][t] and own[t] > q[t]), key=utf8)[:top]
            found |= {(lang, s, "pair", o, v, k + 1) for k, (v, o) in enumerate(pairs)}
            found |= {(lang, s, "term", t, v, k + 1) for k, (v, t) in enumerate(terms)}
    return found


def made_up(seed, count):
    pick = random.Random(seed)
    vocabulary = ["ab", "Ab", "it's", "é", "É", "漢字", "x1y", "_z", "İ", "𝒳", *("".join(pick.choices("abcd", k=3)) for _ in range(40))]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randrange(30))) for _ in range(count)]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "É", None]), t) for t in texts]
    return [*rows, *[("en", "s1", "the same Text")] * 60, *[("en", "s2", "the same Text")] * 3, ("en", "s3", None), ("en", "s4", "..."),
            ("fr", "s1", "rare words"), ("fr", "s2", ""), ("it", "s1", "ab " * 20_000)]


def test_divergence_equals_brute_force(spark):
    rows = made_up(1, 300)
    frame = spark.createDataFrame(rows, "lang string, source string, text string")
    found = source_divergence(frame.withColumn("value", F.lit(1)).withColumn("term", F.lit("x")).repartition(7)).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(rows)
    assert source_divergence(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_document_sources_equal_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "source", "text").collect()
    found = document_source_divergence(spark, data_dir)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert set(map(tuple, found.collect())) == brute_force(rows)
