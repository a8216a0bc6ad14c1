"""Runs of missing numbers and least-squares planes against plain Python. All
numbers are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from helpers import duck
from parcelflow.operators.ranking import missing_runs
from parcelflow.operators.stats import plane_fit
from parcelflow.plans import analysis


@pytest.mark.parametrize("share", [0.1, 0.5, 0.97])
def test_missing_runs_equal_a_scan(spark, share):
    pick = random.Random(int(share * 100))
    state = {k: pick.random() > share for k in range(5000) if pick.random() > 0.3} | {10**11: True}
    expected, run = set(), None
    numbers = sorted(state)
    for last, k in zip([None, *numbers], numbers):
        if last is not None and k > last + 1:
            expected.add((last + 1, k - 1, False))
        if state[k]:
            run = None
        elif run and run[1] == k - 1:
            run[1] = k
        else:
            run = [k, k]
            expected.add(id(run))
            state[id(run)] = run
    expected = {(*state[x], True) if isinstance(x, int) else x for x in expected}
    rows = spark.createDataFrame([(k, state[k]) for k in numbers], "n long, kept boolean").repartition(3)
    found = missing_runs(rows, "n", "kept").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_plane_fit_equals_numpy(spark):
    pick = np.random.default_rng(6)
    rows = [("exact", 45 + 3.2 * a + 1.8 * b, a, b) for a, b in pick.uniform(1, 30, (50, 2)).tolist()]
    rows += [("noisy", *r) for r in pick.uniform(1, 30, (50, 3)).tolist()]
    rows += [("line", float(k), k * 0.1, k * 0.3) for k in range(9)] + [("constant", float(k), 5.1, float(k)) for k in range(9)]
    rows += [("two", 1.0, 2.0, 3.0), ("two", 2.0, 1.0, 7.0)] + [("flat", 5.5, a, b) for a, b in pick.uniform(1, 30, (9, 2)).tolist()]
    found = {r.zone: r for r in plane_fit(spark.createDataFrame(rows, "zone string, t double, a double, b double"), "zone", "t", "a", "b").collect()}
    assert [found["exact"][k] for k in ("constant", "per_x", "per_y", "r2")] == pytest.approx([45, 3.2, 1.8, 1])
    data = np.array([r[1:] for r in rows if r[0] == "noisy"])
    best, left, *_ = np.linalg.lstsq(np.column_stack([np.ones(50), data[:, 1:]]), data[:, 0], rcond=None)
    r2 = 1 - left[0] / ((data[:, 0] - data[:, 0].mean()) ** 2).sum()
    assert [found["noisy"][k] for k in ("constant", "per_x", "per_y", "r2")] == pytest.approx([*best, r2])
    assert all(found[zone][k] is None for zone in ("line", "constant", "two") for k in ("constant", "per_x", "per_y", "r2"))
    assert found["flat"].r2 is None and found["flat"].constant == pytest.approx(5.5)


def test_scatter_sample_has_the_wanted_points(spark, small_dir):
    sample = analysis.scatter_sample(spark, small_dir, 500)
    sizes = {r.zone: r.n for r in sample.groupBy("zone").agg({"*": "count"}).toDF("zone", "n").collect()}
    expected = duck(analysis.SCATTER_SAMPLE_SIZES_SQL, small_dir)
    assert sizes == dict(zip(expected["zone"], expected["points"]))
    few = analysis.scatter_sample(spark, small_dir, 7)
    assert few.exceptAll(sample).count() == 0 and few.count() == 7 * len(sizes)
