"""Clusters, encoded feature names, buckets and the t distribution on small made-up rows."""

import math
import os

import pytest

from carteira.functions.stats import t_cdf, t_quantile_value
from carteira.operators.ordered import running_totals
from carteira.operators.quantiles import add_buckets
from carteira.plans import clustering, incremental


def test_dividing_clusters_gives_four(spark):
    sizes = clustering.hierarchical_segments(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").groupBy("cluster").count().collect()
    assert sorted(r["cluster"] for r in sizes) == [0, 1, 2, 3]


def test_a_column_without_splits_is_one_bucket(spark):
    rows = spark.createDataFrame([(1.0,), (1.0,), (None,)], "x double")
    assert [r["b"] for r in add_buckets(rows, {"b": (rows["x"], [])}).collect()] == [0, 0, None]


def test_running_totals_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "x double")
    assert running_totals(rows, ["x"], {"s": rows["x"]}).count() == 0


@pytest.mark.parametrize(("p", "df", "expected"), [(0.975, 1, 12.706204736), (0.975, 10, 2.228138852), (0.995, 1e6, 2.575834220)])
def test_t_quantiles_match_published_values(p, df, expected):
    assert math.isclose(t_quantile_value(p, df), expected, rel_tol=1e-5)
    assert math.isclose(t_cdf(-expected, df), 1 - p, rel_tol=1e-4)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    spark.read.parquet(f"{source}/purchases.parquet").repartition(3).write.parquet(f"{tmp_path}/purchases.parquet")
    # Amounts are summed in another order, so compare what follows from them.
    folder, file = (sorted(map(str, incremental.streaming_segments(spark, d).drop("Valor").collect())) for d in (str(tmp_path), source))
    assert folder == file and folder
