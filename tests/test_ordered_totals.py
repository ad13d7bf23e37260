"""Running totals, exact splits and one-dimensional k-means on small made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carteira.operators import features
from carteira.operators.features import fit_kmeans_1d
from carteira.operators.ordered import running_totals
from carteira.operators.sampling import sample_exact, split_exact


@pytest.fixture(scope="module")
def sales(spark):
    """Most rows share the first sort key; some repeat in full."""
    rng = np.random.default_rng(5)
    n = 2000
    rows = pd.DataFrame({
        "key": np.where(rng.random(n) < 0.8, 7, rng.integers(0, 20, n)),
        "name": rng.integers(0, 300, n),
        "amount": rng.integers(0, 50, n),
        "region": rng.choice(["north", "south"], n),
    })
    return rows, spark.createDataFrame(rows).repartition(5)


@pytest.mark.parametrize("n_ranges", [1, 3, 40])
@pytest.mark.parametrize("groups", [[], ["region"]])
def test_running_totals_equal_a_plain_sort(sales, n_ranges, groups):
    rows, table = sales
    found = running_totals(
        table, ["key", "name", "amount"], {"so_far": F.col("amount")}, groups, totals={"all": F.col("amount")},
        descending_first=True, n_ranges=n_ranges,
    ).toPandas()
    by = [*groups, "key", "name", "amount"]
    want = rows.sort_values(by, ascending=[c != "key" for c in by])
    parts = want.groupby(groups) if groups else want.assign(one=1).groupby("one")
    want = want.assign(position=parts.cumcount(), so_far=parts["amount"].cumsum(), all=parts["amount"].transform("sum"))
    columns = [*groups, "position", "key", "name", "amount", "so_far", "all"]
    order = [*groups, "position"]
    pd.testing.assert_frame_equal(
        found[columns].sort_values(order).reset_index(drop=True),
        want[columns].sort_values(order).reset_index(drop=True), check_dtype=False,
    )


def test_a_repeated_value_spreads_over_ranges(spark):
    same = spark.range(4000).select(F.lit(1.5).alias("x"))
    found = running_totals(same, ["x"], {"n": F.lit(1)}, n_ranges=8).toPandas()
    assert sorted(found["position"]) == list(range(4000))
    assert (found["n"] == found["position"] + 1).all()


def test_splits_have_exact_sizes(spark):
    table = spark.range(1000).withColumn("x", F.col("id") % 7)
    parts = [("test", 200), ("validation", 200), ("train", -1)]
    split = split_exact(table, parts, seed=3)
    assert {r["split"]: r["count"] for r in split.groupBy("split").count().collect()} == {"test": 200, "validation": 200, "train": 600}
    again = split_exact(table.repartition(7), parts, seed=3)
    assert split.exceptAll(again).count() == 0
    # Exact copies on both sides of a border.
    copies = spark.range(10).select(F.lit(1).alias("x"))
    sizes = {r["split"]: r["count"] for r in split_exact(copies, [("a", 3), ("b", -1)]).groupBy("split").count().collect()}
    assert sizes == {"a": 3, "b": 7}
    assert split_exact(table.limit(0), parts).count() == 0


def test_samples_have_exact_sizes(spark):
    table = spark.range(1000)
    sample = sample_exact(table, 100, seed=1)
    assert sample.count() == sample.distinct().count() == 100
    assert 350 < sample.agg(F.avg("id")).first()[0] < 650
    assert sample_exact(table, 5000).count() == 1000
    assert sample_exact(spark.range(10).select(F.lit(1).alias("x")), 4).count() == 4


def test_k_means_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"x": rng.normal(size=3000).round(2), "two": rng.integers(0, 2, 3000) * 1.0, "same": 4.0, "none": np.nan})
    centres = fit_kmeans_1d(spark.createDataFrame(rows), list(rows.columns))
    assert centres["same"] == [4.0] and centres["two"] == [0.0, 1.0] and centres["none"] == []
    x, found = rows["x"].to_numpy(), np.array(centres["x"])
    nearest = np.abs(x[:, None] - found[None, :]).argmin(1)
    assert len(found) == 5
    assert np.allclose([x[nearest == i].mean() for i in range(5)], found)
    with pytest.raises(RuntimeError):
        fit_kmeans_1d(spark.createDataFrame(rows), ["x"], max_iter=1)


def test_k_means_takes_few_spark_jobs_and_settles_on_true_means(spark, monkeypatch):
    """Slow centres don't start a job each time they move, also where groups hold many values."""
    monkeypatch.setattr(features, "GROUPS", 500)
    x = np.sort(np.random.default_rng(1).lognormal(10, 1, 4000))
    rows = spark.createDataFrame(pd.DataFrame({"x": x}))
    spark.sparkContext.setJobGroup("k-means", "k-means")
    (centres,) = fit_kmeans_1d(rows, ["x"]).values()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("k-means"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    nearest = np.abs(x[:, None] - np.array(centres)).argmin(1)
    assert centres == pytest.approx([x[nearest == i].mean() for i in range(5)], rel=1e-12)
    assert jobs < 50
