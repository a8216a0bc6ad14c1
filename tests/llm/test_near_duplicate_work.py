"""Work on large groups of near copies. All texts are made up for the tests."""

from __future__ import annotations

import random

from parcelflow.llm import near_duplicates


def near_copies(count):
    pick = random.Random(count)
    base = [f"w{k}" for k in range(200)]
    for k in range(count):
        copy = list(base)
        for _ in range(pick.randrange(1, 4)):  # some pairs link, others just don't
            copy[pick.randrange(200)] = f"x{pick.randrange(10_000)}"
        yield k, " ".join(copy)


def test_verified_pairs_grow_with_the_documents(spark, monkeypatch):
    verified, plain = [], near_duplicates._linked

    def counted(pairs, *args):
        verified[-1] += pairs.count()
        return plain(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    for count in (60, 240):
        verified.append(0)
        rows = list(near_copies(count))
        found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        sets = [{tuple(w[k:k + 5]) for k in range(196)} for w in (t.split() for _, t in rows)]
        group = list(range(count))
        find = lambda k: k if group[k] == k else find(group[k])
        for a in range(count):
            for b in range(a):
                if find(a) != find(b) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[max(find(a), find(b))] = min(find(a), find(b))
        assert {r.doc_id: r.component_id for r in found} == {k: find(k) for k in range(count)}
    assert verified[1] <= 8 * verified[0], verified
    assert verified[1] <= 10 * 240, verified


def test_a_shared_passage_lists_its_documents_once(spark):
    rows = [(doc, 100, doc, at + doc, shingle) for doc in range(4) for at, shingle in enumerate(range(10, 40))]
    rows += [(doc, 100, doc, 0, 50) for doc in (1, 2)]
    found = near_duplicates._shared_passages(spark.createDataFrame(rows, "doc long, n int, label long, at int, shingle long"))
    assert sorted((r.doc, r.at) for r in found.collect()) == [(0, 0), (1, 0), (1, 1), (2, 0), (2, 2), (3, 3)]


def test_near_copies_are_first_compared_with_the_least_changed(spark, monkeypatch):
    # The copies are linked with their original only, not with each other.
    left, plain = [], near_duplicates._pairs_between_groups
    monkeypatch.setattr(near_duplicates, "_pairs_between_groups", lambda *args: left.append(plain(*args)) or left[-1])
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(f"x{k}" if at % 50 == k % 50 else word for at, word in enumerate(base))) for k in range(40)]
    rows.append((40, " ".join(base)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert left[0].count() == 0
