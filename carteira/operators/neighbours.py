"""Exact k nearest neighbours (Euclidean) within one table, without an all-pairs join.

1. Rows are reduced to distinct feature vectors with their multiplicity, so a mass of
   identical rows (however hot) is a single vector whose neighbours are its own copies.
2. A search tree grows over the vectors, one level a turn. Every node that is still too large
   is cut along its widest feature, at quantiles of its own vectors. Counts, bounding boxes and
   quantiles are grouped aggregates, so leaves stay bounded however large the table is, and no
   sample or tree has to fit into one place.
3. Each leaf finds the nearest of its own vectors. They give a radius that holds k neighbours.
4. Vectors go down the tree again, into every node whose bounding box touches that radius. The
   leaves they reach offer their nearest vectors, and the best k of all are kept.

Ties at the k-th distance may be broken either way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize, ship_package

#: Slices that a node is cut into at once.
FAN = 16
#: Vectors that meet the vectors of another leaf in one group.
GUESTS = 10_000
#: Numbers in a block of differences between vectors: 8 MB.
BLOCK = 1_000_000


def nearest_in(query: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query row, up to k nearest of the points that differ from it: places and distances, sorted."""
    kk = min(k, len(points))
    places, distances = np.empty((len(query), kk), np.int64), np.empty((len(query), kk))
    step = max(1, BLOCK // max(points.size, 1))
    for first in range(0, len(query), step):
        apart = np.sqrt(((query[first : first + step, None, :] - points[None, :, :]) ** 2).sum(axis=2))
        apart[apart == 0] = np.inf
        near = np.argpartition(apart, kk - 1, axis=1)[:, :kk]
        own = np.take_along_axis(apart, near, axis=1)
        order = np.argsort(own, axis=1, kind="stable")
        places[first : first + step] = np.take_along_axis(near, order, axis=1)
        distances[first : first + step] = np.take_along_axis(own, order, axis=1)
    return places, distances


def _offers(query: pd.DataFrame, points: pd.DataFrame, vcols: list[str], k: int) -> pd.DataFrame:
    """The queries with the ``near`` vectors that a leaf offers, and the ``radius`` that holds k rows of them."""
    out = query[["id", "copies"]].copy()
    if not len(query):  # hosts whose guests all went to other parts
        return out.assign(near=pd.Series([], dtype=object), radius=0.0)
    at = points[vcols].to_numpy(float)
    copies = points["copies"].to_numpy()
    places, distances = nearest_in(query[vcols].to_numpy(float), at, k)
    rows = query["copies"].to_numpy()[:, None] - 1 + np.cumsum(copies[places], axis=1)
    out["radius"] = np.where(query["copies"] > k, 0.0, np.where(rows >= k, distances, np.inf).min(axis=1))
    out["near"] = [
        [{"distance": d, "copies": copies[p], "vector": at[p]} for p, d in zip(*row, strict=True) if d < np.inf]
        for row in zip(places, distances, strict=True)
    ]
    return out


def _boxes(points: DataFrame, vcols: list[str]) -> DataFrame:
    """Size and bounding box of every node; ``diagonal`` is the largest distance within the box."""
    box = points.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.min(c) for c in vcols]).alias("low"), F.array(*[F.max(c) for c in vcols]).alias("high")
    )
    sides = F.zip_with("high", "low", lambda a, b: a - b)
    square = F.aggregate(sides, F.lit(0.0), lambda s, x: s + x * x)
    return box.withColumns({"diagonal": F.sqrt(square), "widest": F.array_position(sides, F.array_max(sides)).cast("int")})


def _cut(points: DataFrame, large: DataFrame, vcols: list[str]) -> DataFrame:
    """Move the vectors of the large nodes into slices of their node."""
    value = F.element_at(F.array(*vcols), F.col("widest"))
    inside = points.join(large.select("node", "low", "high", "widest"), "node").withColumn("value", value)
    parts = [i / FAN for i in range(1, FAN)]
    cuts = inside.groupBy("node").agg(
        F.percentile_approx("value", parts, 200).alias("cuts"), F.min("value").alias("least"), F.max("value").alias("most")
    )
    # A cut at the largest value divides nothing; where one value fills nearly all of a node, its range is halved.
    useful = F.array_distinct(F.filter("cuts", lambda x: x < F.col("most")))
    middle = F.col("least") + (F.col("most") - F.col("least")) / 2
    cuts = cuts.select("node", F.when(F.size(useful) > 0, useful).otherwise(F.array(F.when(middle < F.col("most"), middle).otherwise(F.col("least")))).alias("cuts"))
    slice_ = F.size(F.filter("cuts", lambda x: x < F.col("value")))
    return inside.join(cuts, "node").select("id", *vcols, "copies", (F.col("node") * FAN + slice_ + 1).alias("node"))


def _grown(points: DataFrame, vcols: list[str], leaf_rows: int) -> tuple[DataFrame, list[DataFrame]]:
    """The vectors with their leaf, and the nodes of every level below the root.

    Node 0 is the root; the children of node i have the numbers from FAN * i + 1 on.
    """
    rest, leaves, levels = points.withColumn("node", F.lit(0).cast("bigint")), [], []
    within = None
    while True:
        nodes = materialize(_boxes(rest, vcols).withColumn("parent", F.floor((F.col("node") - 1) / FAN)))
        # Two rows of a parent lie no further apart than its diagonal: a radius for leaves of few vectors.
        nodes = nodes.join(within, "parent") if within is not None else nodes.withColumn("within", F.lit(float("inf")))
        large = (F.col("n") > leaf_rows) & (F.col("diagonal") > 0)
        levels.append(nodes.withColumn("is_leaf", ~large))
        leaves.append(rest.join(nodes.where(~large).select("node", "within"), "node"))
        if nodes.where(large).isEmpty():
            return reduce(DataFrame.unionByName, leaves), levels[1:]
        within = nodes.where(large).select(F.col("node").alias("parent"), F.col("diagonal").alias("within"))
        rest = materialize(_cut(rest, nodes.where(large), vcols))


def _reached(open_: DataFrame, levels: list[DataFrame], vcols: list[str]) -> DataFrame:
    """Every vector with each other leaf whose box lies within its radius."""
    at, found = open_.withColumn("at", F.lit(0).cast("bigint")), []
    for nodes in levels:
        children = nodes.select(F.col("parent").alias("at"), F.col("node").alias("child"), "low", "high", "is_leaf")
        sides = [F.greatest(F.col("low")[i] - F.col(c), F.col(c) - F.col("high")[i], F.lit(0.0)) for i, c in enumerate(vcols)]
        gap = F.sqrt(sum((s * s for s in sides), F.lit(0.0)))
        # Rounding must not hide a box that just touches the radius.
        near = at.join(children, "at").where(gap <= F.col("radius") * (1 + 1e-9)).drop("at", "low", "high").withColumnRenamed("child", "at")
        found.append(near.where(F.col("is_leaf") & (F.col("at") != F.col("node"))))
        at = near.where(~F.col("is_leaf")).drop("is_leaf")
    return reduce(DataFrame.unionByName, found).select("id", *vcols, "copies", F.col("at").alias("node"))


def exact_neighbours(df: DataFrame, features: Sequence[str], k: int = 5, leaf_rows: int = 4_000) -> DataFrame:
    """Distinct vectors of ``df[features]`` (nulls are not allowed) with their k nearest other rows.

    Returns the features, ``copies`` (rows that have the vector) and ``neighbours``, an array of k
    feature arrays; a vector with copies lists them first, at distance 0. There are fewer only if the
    table has no more rows. A leaf of the search holds at most ``leaf_rows`` vectors (at least k, so
    that a divided node always holds enough neighbours).
    """
    leaf_rows = max(leaf_rows, k)
    ship_package(df.sparkSession)
    vcols = [f"v{i}" for i in range(len(features))]
    named = [F.col(c).cast("double").alias(v) for c, v in zip(features, vcols, strict=True)]
    distinct = df.select(*named).groupBy(*vcols).agg(F.count(F.lit(1)).alias("copies"))
    points, levels = _grown(materialize(distinct.withColumn("id", F.monotonically_increasing_id())), vcols, leaf_rows)
    points = materialize(points)
    offer = "id long, copies long, near array<struct<distance: double, copies: long, vector: array<double>>>, radius double"
    own = materialize(points.groupBy("node").applyInPandas(lambda rows: _offers(rows, rows, vcols, k), offer))
    offers = own.select("id", "near")
    if levels:
        radius = F.least("radius", "within")
        open_ = points.join(own.select("id", "radius"), "id").withColumn("radius", radius).where(F.col("radius") > 0).drop("within")
        visits = materialize(_reached(open_, levels, vcols))
        # A leaf that many vectors visit receives them in several parts, each with all of its own vectors.
        parts = visits.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / GUESTS).cast("int").alias("parts"))
        guests = visits.join(parts, "node").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        hosts = points.join(parts, "node").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        hosts = hosts.select(*[F.col(c).alias(c) for c in hosts.columns])  # both come from the same vectors
        met = guests.groupBy("node", "part").cogroup(hosts.groupBy("node", "part"))
        offers = offers.unionByName(met.applyInPandas(lambda a, b: _offers(a, b, vcols, k), offer).select("id", "near"))
    best = offers.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    repeated = lambda vector, times: F.array_repeat(vector, F.least(times, F.lit(k)).cast("int"))
    others = F.flatten(F.transform("near", lambda x: repeated(x["vector"], x["copies"])))
    return points.join(best, "id").select(
        *[F.col(v).alias(c) for c, v in zip(features, vcols, strict=True)],
        "copies",
        F.slice(F.concat(repeated(F.array(*vcols), F.col("copies") - 1), others), 1, k).alias("neighbours"),
    )
