"""Exact neighbours agree with brute force (many small leaves force the refinement pass),
and oversampling makes equal classes from segments between true neighbours."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carteira.operators.balance import oversample
from carteira.operators.neighbours import _grown, exact_neighbours

K = 5


def _points():
    rng = np.random.default_rng(11)
    base = np.round(rng.normal(size=(300, 3)) * [1.0, 5.0, 100.0], 2)
    hot = np.tile([[0.5, 1.0, 10.0]], (40, 1))  # one vector repeated many times
    dup = base[:15]  # a few repeated rows
    return np.vstack([base, hot, dup, [[50.0, 50.0, 5000.0]]])


def _brute(points: np.ndarray, x: np.ndarray) -> list[float]:
    d = np.sqrt(((points - x) ** 2).sum(axis=1))
    d = np.sort(d)
    return d[1 : K + 1].tolist()  # drop one copy of x itself


@pytest.mark.parametrize("leaf_rows", [8, 40, 10_000])
def test_neighbours_match_brute_force(spark, leaf_rows):
    pts = _points()
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double, c double")
    out = exact_neighbours(df, ["a", "b", "c"], k=K, leaf_rows=leaf_rows).collect()
    distinct = {tuple(p) for p in pts}
    assert len(out) == len(distinct)
    assert sum(r["copies"] for r in out) == len(pts)
    for r in out:
        x = np.array([r["a"], r["b"], r["c"]])
        got = sorted(float(np.sqrt(((np.array(v) - x) ** 2).sum())) for v in r["neighbours"])
        assert got == pytest.approx(_brute(pts, x), abs=1e-9)


def test_leaves_stay_bounded_around_a_frequent_value(spark):
    rows = [(i, float(i % 50 == 0), float(i % 7 == 0), float(i)) for i in range(3000)]  # two features are nearly constant
    points = spark.createDataFrame(rows, "id long, v0 double, v1 double, v2 double").withColumn("copies", F.lit(1).cast("long"))
    grown, levels = _grown(points, ["v0", "v1", "v2"], 30)
    sizes = [r["count"] for r in grown.groupBy("node").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 30
    assert sum(level.where("is_leaf").count() for level in levels) == len(sizes)


def test_oversample_balances_with_neighbour_segments(spark):
    pts = _points()
    rows = [(i, *map(float, p), i % 4 == 0) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "index long, a double, b double, c double, y boolean")
    out = oversample(df, ["a", "b", "c"], "y", keep=["index"], k=K, seed=1).collect()
    goods = sum(1 for r in out if not r["y"])
    bads = sum(1 for r in out if r["y"])
    assert goods == bads == sum(1 for r in rows if not r[4])
    synth = [r for r in out if r["synthetic"]]
    assert all(r["index"] is None and r["y"] for r in synth)
    assert len(out) - len(synth) == len(rows)
    minority = np.array([r[1:4] for r in rows if r[4]])
    for r in synth:
        s = np.array([r["a"], r["b"], r["c"]])
        ok = False
        for x in minority:
            d = np.sqrt(((minority - x) ** 2).sum(axis=1))
            radius = np.sort(d)[K]  # 5th other row (index 0 is x itself)
            for y in minority[d <= radius + 1e-12]:
                seg = y - x
                if not seg.any():
                    ok = ok or np.allclose(s, x)
                    continue
                u = float(np.dot(s - x, seg) / np.dot(seg, seg))
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * seg, s, atol=1e-6):
                    ok = True
                    break
            if ok:
                break
        assert ok, s


def test_sparse_minority_keeps_every_row(spark):
    # made-up rows: three far-apart defaulters (fewer than five neighbours) and one lone defaulter case
    rows = [(i, float(i), float(i % 3), False) for i in range(20)]
    rows += [(100, 1000.0, 0.0, True), (101, -1000.0, 5.0, True), (102, 0.0, 9000.0, True)]
    df = spark.createDataFrame(rows, "index long, a double, b double, y boolean")
    nb = exact_neighbours(df.where("y"), ["a", "b"], k=K, leaf_rows=1).collect()
    assert len(nb) == 3 and all(len(r["neighbours"]) == 2 for r in nb)
    out = oversample(df, ["a", "b"], "y", keep=["index"], k=K).collect()
    assert sum(1 for r in out if r["y"]) == sum(1 for r in out if not r["y"]) == 20
    lone = [r for r in rows if not r[3]] + [(100, 5.0, 5.0, True)]
    out = oversample(spark.createDataFrame(lone, df.schema), ["a", "b"], "y", keep=["index"], k=K).collect()
    synth = [r for r in out if r["synthetic"]]
    assert len(synth) == 19 and all((r["a"], r["b"]) == (5.0, 5.0) for r in synth)
