"""Isolation forest: planted outliers score lowest, the flagged share matches the
contamination, the vectorised walk agrees with a per-row walk, and a saved model
scores identically after loading."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from carteira.operators.isolation import (
    IsolationForest,
    IsolationForestModel,
    average_path,
    grow_tree,
    mean_path_lengths,
)
from carteira.plans import anomaly


def _rows():
    rng = np.random.default_rng(7)
    normal = rng.normal(0.0, 1.0, size=(600, 3))
    planted = np.array([[9.0, 9.0, 9.0], [-9.0, 8.0, 0.0], [0.0, -10.0, 9.0], [12.0, 0.0, -9.0]])
    data = np.vstack([normal, planted, normal[:20]])  # repeated rows on purpose
    return [(i, Vectors.dense(r.tolist())) for i, r in enumerate(data)], list(range(600, 604))


def test_average_path_matches_definition():
    assert average_path(1) == 0.0 and average_path(2) == 1.0
    n = 100
    harmonic = sum(1.0 / i for i in range(1, n))
    assert average_path(n) == pytest.approx(2.0 * harmonic - 2.0 * (n - 1) / n, rel=5e-3)  # H(i) taken as ln(i) + Euler gamma


def test_vectorised_walk_matches_per_row_walk():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(100, 4))
    nodes = grow_tree(x, np.random.default_rng(1), 7)
    width = len(nodes)
    forest = {k: np.zeros((1, width)) for k in ("threshold", "path")}
    forest.update({k: np.full((1, width), -1, dtype=np.int64) for k in ("feature", "left", "right")})
    for node, f, thr, left, right, path in nodes:
        forest["feature"][0, node], forest["threshold"][0, node] = f, thr
        forest["left"][0, node], forest["right"][0, node], forest["path"][0, node] = left, right, path
    forest["max_depth"] = 7
    probe = rng.normal(size=(50, 4)) * 2
    fast = mean_path_lengths(probe, forest)
    by_id = {n[0]: n for n in nodes}
    for row, got in zip(probe, fast):
        node = by_id[0]
        while node[1] >= 0:
            node = by_id[node[3]] if row[node[1]] <= node[2] else by_id[node[4]]
        assert got == pytest.approx(node[5])


def test_planted_outliers_score_lowest_and_round_trip(spark, tmp_path):
    rows, planted = _rows()
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("features", VectorUDT())])
    df = spark.createDataFrame(rows, schema)
    model = IsolationForest(numTrees=100, sampleSize=100, contamination=0.1, seed=0).fit(df)
    out = model.transform(df).orderBy("isolation_score").collect()
    # A point beyond every sampled value follows the extreme branches, so it scores like the
    # most extreme sampled rows: the planted rows lie within the lowest 1% of scores.
    assert set(planted) <= {r["id"] for r in out[: len(out) // 100]}
    assert out[0]["id"] in planted
    flagged = sum(1 for r in out if r["anomaly"] == -1)
    assert abs(flagged - 0.1 * len(out)) <= 2
    assert all(-1.0 <= r["isolation_score"] < 0.0 for r in out)
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    again = IsolationForestModel.load(path).transform(df).orderBy("id").collect()
    first = sorted(out, key=lambda r: r["id"])
    assert [r["isolation_score"] for r in again] == [r["isolation_score"] for r in first]


def test_empty_training_set_gives_a_usable_model(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("features", VectorUDT())])
    empty = spark.createDataFrame([], schema)
    model = IsolationForest(seed=0).fit(empty)
    rows = spark.createDataFrame([(1, Vectors.dense([1.0, 2.0]))], schema)
    out = model.transform(rows).collect()
    assert len(out) == 1 and out[0]["isolation_score"] is not None
