"""Segmentation of web-shop sessions: k-means, divisive clustering, profiles and PCA."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.functions.stats import t_quantile
from carteira.operators import clustering, grouping
from carteira.plans.sessions import NAVIGATION, PAGE_METRICS
from carteira.session import work_dir
from carteira.sources import tables

SORT_BY = "ProductRelated_Duration"
PROFILE = NAVIGATION + ["BounceRates", "ExitRates", "PageValues"]


def clustering_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with all six navigation measures present; columns not used are dropped."""
    df = tables.shopping_sessions(spark, tables_dir)
    return df.select("session_id", *NAVIGATION, "BounceRates", "ExitRates", "PageValues", "Revenue").na.drop(
        "any", subset=NAVIGATION
    )


def kmeans_assignments(spark: SparkSession, tables_dir: str, save: bool = False) -> DataFrame:
    rows = clustering_input(spark, tables_dir)
    fitted = clustering.fit_clusters(rows, NAVIGATION, 3, SORT_BY, "kmeans")
    if save:
        fitted.save(f"{work_dir(spark, 'session_kmeans')}/model")
    return fitted.assign(rows)


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session's k-means cluster (three clusters, numbered by standardized product time)."""
    return kmeans_assignments(spark, tables_dir, save=True).select("session_id", "cluster")


def hierarchical_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four leaf clusters from repeated two-way splits (bisecting k-means)."""
    rows = clustering_input(spark, tables_dir)
    fitted = clustering.fit_clusters(rows, NAVIGATION, 4, SORT_BY, "bisecting")
    return fitted.assign(rows).select("session_id", "cluster")


def cluster_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean measures of each k-means cluster, in original units."""
    assigned = kmeans_assignments(spark, tables_dir)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in PROFILE],
        F.avg(F.col("Revenue").cast("double")).alias("purchase_rate"),
    )


def session_cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes and purchase rates; the fitted scaler and model are saved."""
    assigned = kmeans_assignments(spark, tables_dir, save=True)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("Revenue")).alias("purchases")
    ).withColumn("purchase_rate", F.col("purchases") / F.col("sessions"))


def cluster_purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session clusters from the likeliest to the least likely to buy, with the 95% interval of each rate."""
    n, rate = F.col("sessions"), F.col("purchase_rate")
    half = t_quantile(F.lit(0.975), n - 1) * F.sqrt(rate * (1 - rate) / n)
    place = F.row_number().over(Window.orderBy(rate.desc(), "cluster"))  # a row per cluster
    return session_cluster_report(spark, tables_dir).select(
        place.cast("int").alias("rank"), "cluster", "sessions", "purchases", "purchase_rate",
        (rate - half).alias("ci_lower"), (rate + half).alias("ci_upper"),
    )


def session_grouping_choice(spark: SparkSession, tables_dir: str, choices: tuple[int, ...] = (3, 4)) -> DataFrame:
    """Tightness, separation and spread of purchase rates of groupings into three and into four clusters."""
    rows = clustering_input(spark, tables_dir)
    out = []
    for k in choices:
        assigned = clustering.fit_clusters(rows, NAVIGATION, k, SORT_BY, "kmeans").assign(rows)
        rates = assigned.groupBy("cluster").agg(F.avg(F.col("Revenue").cast("double")).alias("rate"))
        quality = grouping.grouping_quality(assigned, NAVIGATION, "cluster")
        out.append(quality.select(
            F.lit(k).alias("groups"), "*", rates.agg(F.min("rate")).scalar().alias("lowest_rate"),
            rates.agg(F.max("rate")).scalar().alias("highest_rate"),
        ))
    return reduce(DataFrame.unionByName, out)


def session_merge_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar sessions from one tree of merges, cut at four and at three groups.

    The tree is saved, so that it can be cut at any other number later.
    """
    rows = clustering_input(spark, tables_dir)
    tree = grouping.fit_merge_tree(rows, NAVIGATION, SORT_BY)
    tree.save(f"{work_dir(spark, 'session_tree')}/tree")
    return tree.assign(rows, [4, 3]).select("session_id", "group_4", "group_3")


def pca_project(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Sessions projected on the first five principal components of ten measures."""
    measures = NAVIGATION + PAGE_METRICS
    df = tables.shopping_sessions(spark, tables_dir).na.drop("any", subset=measures)
    comps = clustering.fit_components(df, measures, k)
    return comps.project(df).select("session_id", *[f"pc{i + 1}" for i in range(k)])
