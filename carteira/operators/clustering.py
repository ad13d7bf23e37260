"""Clustering and principal components of numeric session measures.

Standardization uses the population deviation (constant columns map to 0). Clusters come
from MLlib ``KMeans`` / ``BisectingKMeans``, run to convergence (tolerance 0) so that every
row sits in the cluster of its nearest centre and each centre is the mean of its rows.
Cluster numbers are made stable by sorting centres on a chosen coordinate.

Principal components come from one aggregation pass of sums and cross-products (the
covariance matrix is p x p, with p the number of measures); the projection is a plain
column expression with the loadings as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MOST_PASSES = 500


def population_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def zscore_sql(moments: dict[str, tuple[float, float]], prefix: str = "z_") -> str:
    parts = []
    for c, (m, s) in moments.items():
        if not s:
            parts.append(f"CASE WHEN `{c}` IS NULL THEN NULL ELSE 0D END AS `{prefix}{c}`")
        else:
            parts.append(f"(CAST(`{c}` AS DOUBLE) - {m!r}D) / {s!r}D AS `{prefix}{c}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


@dataclass
class FittedClusters:
    model: PipelineModel
    order: list[int]  # raw cluster id -> stable number

    def assign(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        out = self.model.transform(df)
        mapping = F.create_map(*[x for raw, num in enumerate(self.order) for x in (F.lit(raw), F.lit(num))])
        out = out.withColumn(name, F.element_at(mapping, F.col("__raw_cluster")).cast("int"))
        return out.drop(*[c for c in out.columns if c.startswith("__")])

    def save(self, path: str) -> None:
        self.model.write().save(path)


def fit_clusters(
    df: DataFrame, columns: Sequence[str], k: int, sort_by: str, method: str = "kmeans", seed: int = 0,
    max_iter: int | None = None,
) -> FittedClusters:
    """Standardize ``columns`` and cluster into ``k`` groups, numbered by the centre's
    standardized ``sort_by`` coordinate (ascending).

    K-means runs until no centre moves, and fails if that takes more than 500 passes; with
    ``max_iter`` it stops after so many passes wherever the centres are."""
    cols = list(columns)
    moments = population_moments(df, cols)
    if method == "bisecting":
        # A cluster is divided by moving its centre in proportion to the centre's length, so
        # centres must not lie at the origin. Distances and the order of centres stay the same.
        moments = {c: (m - 10 * s if s else m, s) for c, (m, s) in moments.items()}
    zcols = [f"__z_{c}" for c in cols]
    if method == "kmeans":
        algo = KMeans(k=k, seed=seed, maxIter=max_iter or MOST_PASSES, tol=0.0, featuresCol="__zv", predictionCol="__raw_cluster")
    elif method == "bisecting":
        algo = BisectingKMeans(k=k, seed=seed, maxIter=20, featuresCol="__zv", predictionCol="__raw_cluster",
                               minDivisibleClusterSize=1.0)
    else:
        raise ValueError(method)
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=zscore_sql(moments, prefix="__z_")),
        VectorAssembler(inputCols=zcols, outputCol="__zv"),
        algo,
    ])
    model = pipeline.fit(df)
    if method == "kmeans" and max_iter is None and model.stages[-1].summary.numIter >= MOST_PASSES:
        raise RuntimeError(f"the clusters still change after {MOST_PASSES} passes")
    centres = model.stages[-1].clusterCenters()
    pos = cols.index(sort_by)
    ranked = sorted(range(len(centres)), key=lambda i: (float(centres[i][pos]), i))
    order = [0] * len(centres)
    for num, raw in enumerate(ranked):
        order[raw] = num
    return FittedClusters(model, order)


@dataclass
class Components:
    columns: list[str]
    means: np.ndarray
    loadings: np.ndarray  # p x k, unit columns
    variances: np.ndarray

    def project(self, df: DataFrame, prefix: str = "pc") -> DataFrame:
        exprs = {}
        for j in range(self.loadings.shape[1]):
            e = F.lit(0.0)
            for i, c in enumerate(self.columns):
                e = e + (F.col(c).cast("double") - F.lit(float(self.means[i]))) * F.lit(float(self.loadings[i, j]))
            exprs[f"{prefix}{j + 1}"] = e
        return df.withColumns(exprs)


def fit_components(df: DataFrame, columns: Sequence[str], k: int) -> Components:
    """Eigenvectors of the population covariance matrix, largest eigenvalue first; each
    vector is signed so that its largest-magnitude entry is positive."""
    cols = list(columns)
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"p{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if i <= j]
    # centre first so that the cross-products do not lose precision: one pass for the means
    means_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    means = np.array([means_row[f"m{i}"] for i in range(p)], dtype=float)
    centred = df.select(*[(F.col(c).cast("double") - F.lit(float(means[i]))).alias(c) for i, c in enumerate(cols)])
    row = centred.agg(*aggs).first()
    n = row["n"]
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"p{i}_{j}"] / n - (row[f"s{i}"] / n) * (row[f"s{j}"] / n)
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vecs = vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return Components(cols, means, vecs, vals[order])
