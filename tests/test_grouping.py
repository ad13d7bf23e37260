"""Quality of groupings and the tree of merges, against versions that compare all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carteira.operators import clustering, grouping
from carteira.plans.clustering import clustering_input, session_grouping_choice
from carteira.plans.sessions import NAVIGATION


def test_quality_equals_comparison_of_all_rows(spark):
    random = np.random.default_rng(6)
    points = np.round(random.normal(size=(200, 2)) * [1, 5], 1)
    groups = random.integers(3, size=200)
    points[0], groups[0] = (50, 1), 7  # a row alone in its group
    table = spark.createDataFrame([(float(x), float(y), int(g)) for (x, y), g in zip(points, groups)], "x double, y double, g int")
    z = (points - points.mean(0)) / points.std(0)
    distance = ((z[:, None] - z) ** 2).sum(2)
    scores = []
    for i, g in enumerate(groups):
        own = (groups == g) & (np.arange(200) != i)
        a, b = distance[i, own].mean() if own.any() else 0, min(distance[i, groups == o].mean() for o in set(groups) - {g})
        scores.append((b - a) / max(a, b) if own.any() else 0)
    found = grouping.grouping_quality(table, ["x", "y"], "g").first()
    within = sum(((z[groups == g] - z[groups == g].mean(0)) ** 2).sum() for g in set(groups))
    assert found["sessions"] == 200
    assert found["silhouette"] == pytest.approx(np.mean(scores))
    assert found["within_ss"] == pytest.approx(within)
    assert found["between_ss"] == pytest.approx((z**2).sum() - within)


def test_quality_of_equal_rows_and_of_one_group(spark):
    same = spark.createDataFrame([(1.0, g) for g in (0, 0, 1, 1)], "x double, g int")
    assert grouping.grouping_quality(same, ["x"], "g").first()[1:] == (0, 0, 0)
    single = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, g int")
    assert grouping.grouping_quality(single, ["x"], "g").first()["silhouette"] == 0


def test_choice_divides_one_total_spread(spark, sf001):
    three, four = sorted(session_grouping_choice(spark, sf001).collect())
    assert (three["groups"], four["groups"]) == (3, 4)
    assert three["within_ss"] + three["between_ss"] == pytest.approx(four["within_ss"] + four["between_ss"])
    assert four["within_ss"] < three["within_ss"] and three["lowest_rate"] <= three["highest_rate"]


def test_cuts_come_from_one_tree(spark, sf001, tmp_path):
    rows = clustering_input(spark, sf001)
    tree = grouping.fit_merge_tree(rows, NAVIGATION, "ProductRelated_Duration", leaves=40)
    tree.save(str(tmp_path / "tree"))
    assert spark.read.parquet(str(tmp_path / "tree/merges")).count() == len(tree.merges) == len(tree.leaves) - 1
    found = tree.assign(rows, [4, 3, 1])
    pairs = found.select("group_4", "group_3").distinct().collect()
    assert len(pairs) == 4 and {r["group_3"] for r in pairs} == {0, 1, 2}  # each of the four lies in one of the three
    means = found.groupBy("group_4").agg(F.avg("ProductRelated_Duration").alias("m")).orderBy("group_4").collect()
    assert [r["m"] for r in means] == sorted(r["m"] for r in means)
    best = clustering.fit_clusters(rows, NAVIGATION, 4, "ProductRelated_Duration").assign(rows)
    spread = [grouping.grouping_quality(t, NAVIGATION, c).first()["within_ss"] for t, c in ((found, "group_4"), (best, "cluster"))]
    assert spread[0] <= 1.5 * spread[1]


def test_merges_raise_the_spread_least():
    assert grouping.merge_groups([10, 1, 1, 10], np.array([[0.0], [1.0], [3.0], [4.5]])) == [(0, 1), (2, 3), (4, 5)]
    assert grouping.merge_groups([3], np.array([[0.0]])) == []


def test_tree_of_few_distinct_rows(spark):
    rows = spark.createDataFrame([(float(x % 3), 1.0) for x in range(30)], "x double, y double")
    found = grouping.fit_merge_tree(rows, ["x", "y"], "x").assign(rows, [4, 2]).distinct().collect()
    assert sorted((r["x"], r["group_4"]) for r in found) == [(0, 0), (1, 1), (2, 2)]
