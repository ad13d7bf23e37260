"""Choosing a number of groups: quality of a grouping, and a tree of merges that can be cut at any number.

Both work from each group's size, mean and spread, so rows are never compared with one another.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators.clustering import FittedClusters, fit_clusters, population_moments

#: Mean squared distances below this count as none; measures have unit variance.
NOTHING = 1e-12


def standardized(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Z-scores of the columns over all rows; 0 for a constant column."""
    return {c: (F.col(c).cast("double") - m) / s if s else F.lit(0.0) for c, (m, s) in population_moments(df, columns).items()}


def grouping_quality(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """One row with ``sessions``, ``within_ss``, ``between_ss`` and ``silhouette`` of the groups in ``group``.

    Distances are squared and Euclidean, over standardized columns. The mean squared distance from a
    row to a group's rows is its squared distance to their mean plus their mean spread, so the exact
    silhouette needs one pass over the rows. A row alone in its group counts 0, as does a single group.
    """
    rows = df.select(group, *[z.alias(c) for c, z in standardized(df, columns).items()])
    spread = sum((F.var_pop(c) for c in columns), F.lit(0.0))
    groups = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), spread.alias("spread"), *[F.avg(c).alias(c) for c in columns]).collect()
    total = sum(g["n"] for g in groups)
    middle = {c: sum(g["n"] * g[c] for g in groups) / max(total, 1) for c in columns}
    own, other = [], []
    for g in groups:
        here = F.col(group) == g[group]
        mean = sum(((F.col(c) - g[c]) * (F.col(c) - g[c]) for c in columns), F.lit(0.0)) + g["spread"]
        own.append(F.when(here, mean * g["n"] / (g["n"] - 1) if g["n"] > 1 else F.lit(None).cast("double")))
        other.append(F.when(~here, mean))
    a, b = F.coalesce(*own, F.lit(None).cast("double")), F.array_min(F.array(*other))
    larger = F.greatest(a, b)
    silhouette = F.when(a.isNotNull() & b.isNotNull() & (larger > NOTHING), (b - a) / larger).otherwise(0.0)
    return rows.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.lit(float(sum(g["n"] * g["spread"] for g in groups))).alias("within_ss"),
        F.lit(float(sum(g["n"] * (g[c] - middle[c]) ** 2 for g in groups for c in columns))).alias("between_ss"),
        F.avg(silhouette).alias("silhouette"),
    )


def merge_groups(sizes: Sequence[int], means: np.ndarray) -> list[tuple[int, int]]:
    """Merge groups two at a time until one is left, always the pair that raises the total spread least.

    Given groups are numbered from 0; every merge makes a group with the next number.
    """
    sizes, means = [float(n) for n in sizes], [np.asarray(m, float) for m in means]
    alive, merges = list(range(len(sizes))), []
    while len(alive) > 1:
        n, at = np.array([sizes[i] for i in alive]), np.array([means[i] for i in alive])
        cost = n[:, None] * n / (n[:, None] + n) * ((at[:, None] - at) ** 2).sum(2)
        cost[np.tril_indices(len(alive))] = np.inf
        a, b = (alive[int(i)] for i in np.unravel_index(np.argmin(cost), cost.shape))
        merges.append((a, b))
        sizes.append(sizes[a] + sizes[b])
        means.append((sizes[a] * means[a] + sizes[b] * means[b]) / sizes[-1])
        alive = [i for i in alive if i not in (a, b)] + [len(sizes) - 1]
    return merges


@dataclass
class MergeTree:
    """A tree over small clusters: their sizes, their mean in the column that numbers groups, and the merges."""

    clusters: FittedClusters
    leaves: list[int]
    sizes: list[int]
    order: list[float]
    merges: list[tuple[int, int]]

    def cut(self, groups: int) -> dict[int, int]:
        """The group of every small cluster when ``groups`` are left, numbered by ascending mean."""
        members = {i: [i] for i in range(len(self.leaves))}
        for number, (a, b) in enumerate(self.merges[: max(0, len(self.leaves) - groups)], len(self.leaves)):
            members[number] = members.pop(a) + members.pop(b)
        mean = lambda own: sum(self.sizes[i] * self.order[i] for i in own) / sum(self.sizes[i] for i in own)
        ranked = sorted(members.values(), key=lambda own: (mean(own), min(own)))
        return {self.leaves[i]: group for group, own in enumerate(ranked) for i in own}

    def assign(self, df: DataFrame, groups: Sequence[int]) -> DataFrame:
        """Add a column ``group_<n>`` for every number of groups."""
        out = self.clusters.assign(df, "leaf")
        for n in groups:
            pairs = [F.lit(x) for pair in self.cut(n).items() for x in pair]
            out = out.withColumn(f"group_{n}", F.element_at(F.create_map(*pairs), F.col("leaf")) if pairs else F.lit(None).cast("int"))
        return out.drop("leaf")

    def save(self, path: str) -> None:
        """Write the clusters' model to ``path``/clusters and the merges to ``path``/merges."""
        self.clusters.save(f"{path}/clusters")
        first = len(self.leaves)
        rows = [(first + i, a, b) for i, (a, b) in enumerate(self.merges)]
        SparkSession.active().createDataFrame(rows, "merged int, left int, right int").write.parquet(f"{path}/merges")


def fit_merge_tree(df: DataFrame, columns: Sequence[str], sort_by: str, leaves: int = 200) -> MergeTree:
    """Divide the rows into small clusters and merge these into one tree.

    Only the clusters' sizes and means, at most ``leaves`` rows, reach the driver. Equal rows always
    share their groups.
    """
    clusters = fit_clusters(df, columns, leaves, sort_by, max_iter=20)
    z = standardized(df, columns)
    found = clusters.assign(df, "leaf").groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), *[F.avg(e).alias(c) for c, e in z.items()])
    found = found.orderBy("leaf").collect()
    means = np.array([[r[c] for c in columns] for r in found])
    sizes = [r["n"] for r in found]
    return MergeTree(clusters, [r["leaf"] for r in found], sizes, [r[sort_by] for r in found], merge_groups(sizes, means))
