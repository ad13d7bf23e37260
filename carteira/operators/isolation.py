"""Isolation forest (Liu, Ting and Zhou, 2008) as a Spark ML estimator.

Training draws a bounded sample: every tree sees at most ``sampleSize`` rows, so the
whole training input is ``numTrees * sampleSize`` rows however large the table. The
sample is spread over trees with hash ranks, each tree is grown in its own group with
``applyInPandas`` (groups are ``sampleSize`` rows), and the forest, a few thousand nodes,
is the only thing that comes back to the driver. Scoring is an Arrow-batched pandas UDF
that walks all trees for a batch of rows with array indexing, so it runs on every
executor in parallel and never shuffles.

Scores follow the usual convention: ``-2 ** (-mean path length / c(sampleSize))``, so
lower is more abnormal. The fitted ``offset`` is the ``contamination`` quantile of the
training scores; rows scoring below it are predicted outliers (-1), the rest inliers (+1).
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.operators.quantiles import exact_quantiles

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes of one isolation tree as (node, feature, threshold, left, right, path).

    Internal nodes split a random non-constant feature at a uniform threshold between its
    minimum and maximum in the node (values <= threshold go left); leaves carry feature -1
    and ``path`` = depth + c(rows in the leaf).
    """
    nodes: list[list] = []
    stack = [(np.arange(x.shape[0]), 0, -1, 0)]
    while stack:
        idx, depth, parent, side = stack.pop()
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, 0.0])
        if parent >= 0:
            nodes[parent][3 + side] = me
        sub = x[idx]
        if depth < max_depth and len(idx) > 1:
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size:
                f = int(rng.choice(usable))
                thr = float(rng.uniform(lo[f], hi[f]))
                go_left = sub[:, f] <= thr
                nodes[me][1], nodes[me][2] = f, thr
                stack.append((idx[~go_left], depth + 1, me, 1))
                stack.append((idx[go_left], depth + 1, me, 0))
                continue
        nodes[me][5] = depth + average_path(len(idx))
    return [tuple(n) for n in nodes]


def mean_path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Mean over trees of each row's path length, all rows of a batch at once."""
    feat, thr = np.asarray(forest["feature"]), np.asarray(forest["threshold"])
    left, right, path = np.asarray(forest["left"]), np.asarray(forest["right"]), np.asarray(forest["path"])
    n = x.shape[0]
    rows = np.arange(n)
    total = np.zeros(n)
    for t in range(feat.shape[0]):
        node = np.zeros(n, dtype=np.int64)
        for _ in range(forest["max_depth"] + 1):
            f = feat[t, node]
            internal = f >= 0
            if not internal.any():
                break
            value = x[rows, np.where(internal, f, 0)]
            nxt = np.where(value <= thr[t, node], left[t, node], right[t, node])
            node = np.where(internal, nxt, node)
        total += path[t, node]
    return total / feat.shape[0]


class _ForestParams(HasFeaturesCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    sampleSize = Param(Params._dummy(), "sampleSize", "rows drawn for each tree", TypeConverters.toInt)
    contamination = Param(Params._dummy(), "contamination", "share of training rows flagged", TypeConverters.toFloat)
    scoreCol = Param(Params._dummy(), "scoreCol", "output score column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output -1/+1 column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numTrees=100, sampleSize=100, contamination=0.1, scoreCol="isolation_score",
                         predictionCol="anomaly", featuresCol="features", seed=0)


class IsolationForest(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, featuresCol="features", numTrees=100, sampleSize=100, contamination=0.1,
                 scoreCol="isolation_score", predictionCol="anomaly", seed=0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "IsolationForestModel":
        from carteira.session import materialize, ship_package

        ship_package(dataset.sparkSession)
        n_trees, size, seed = self.getOrDefault("numTrees"), self.getOrDefault("sampleSize"), self.getOrDefault("seed")
        x = dataset.select(vector_to_array(F.col(self.getFeaturesCol())).alias("x"))
        n = x.count()
        psi = max(1, min(size, n))
        max_depth = max(1, math.ceil(math.log2(psi)))
        # A bounded frame of about three times the rows the forest needs, then each tree
        # takes the lowest hash ranks among the frame rows offered to it.
        frac = min(1.0, 3.0 * n_trees * size / max(n, 1))
        frame = x.sample(False, frac, seed) if frac < 1.0 else x
        offer = min(1.0, 2.0 * size / max(frac * n, 1.0))
        rid = F.monotonically_increasing_id()
        frame = frame.withColumn("__rid", rid)
        threshold = int(offer * (2**62))
        trees = F.filter(
            F.sequence(F.lit(0), F.lit(n_trees - 1)),
            lambda t: F.lit(offer >= 1.0) | (F.abs(F.xxhash64(F.lit(seed), t, F.col("__rid")) % F.lit(2**62)) < F.lit(threshold)),
        )
        offered = frame.select("x", "__rid", F.explode(trees).alias("tree"))
        ranked = offered.withColumn("__key", F.xxhash64(F.lit(seed + 1), F.col("tree"), F.col("__rid")))
        chosen = ranked.withColumn("__rn", F.row_number().over(Window.partitionBy("tree").orderBy("__key", "__rid")))
        chosen = chosen.where(F.col("__rn") <= size).select("tree", "x")

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            tree = int(pdf["tree"].iloc[0])
            data = np.stack([np.asarray(v, dtype=float) for v in pdf["x"]])
            rng = np.random.default_rng([seed, tree])
            nodes = grow_tree(data, rng, max_depth)
            return pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "path"]).assign(tree=tree)

        schema = "node int, feature int, threshold double, left int, right int, path double, tree int"
        nodes = chosen.groupBy("tree").applyInPandas(grow, schema).collect()
        if not nodes:  # no training rows: one leaf, every row scores alike
            nodes = [{"tree": 0, "node": 0, "feature": -1, "threshold": 0.0, "left": -1, "right": -1, "path": 0.0}]
        width = max(r["node"] for r in nodes) + 1
        trees_seen = sorted({r["tree"] for r in nodes})
        pos = {t: i for i, t in enumerate(trees_seen)}
        arrays = {k: np.full((len(trees_seen), width), v, dtype=float if k in ("threshold", "path") else np.int64)
                  for k, v in (("feature", -1), ("threshold", 0.0), ("left", -1), ("right", -1), ("path", 0.0))}
        for r in nodes:
            i = pos[r["tree"]]
            for k in arrays:
                arrays[k][i, r["node"]] = r[k]
        forest = {k: v.tolist() for k, v in arrays.items()}
        forest.update(max_depth=max_depth, psi=psi)
        model = IsolationForestModel(forest=json.dumps(forest))
        model._set(**{p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p) and p.name in
                      ("featuresCol", "numTrees", "sampleSize", "contamination", "scoreCol", "predictionCol", "seed")})
        q = self.getOrDefault("contamination")
        # The score column alone is written once, so the quantile passes do not walk the trees again.
        score_col = self.getOrDefault("scoreCol")
        scores = materialize(model.score(dataset).select(score_col))
        offset = exact_quantiles(scores, [score_col], [q])[score_col][0]
        model._set(offset=float(offset) if offset is not None else float("-inf"))
        return model


class IsolationForestModel(Model, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    forest = Param(Params._dummy(), "forest", "fitted trees as JSON", TypeConverters.toString)
    offset = Param(Params._dummy(), "offset", "score threshold below which a row is an outlier", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, forest=None, offset=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _score_udf(self):
        from carteira.session import ship_package

        forest = json.loads(self.getOrDefault("forest"))
        norm = average_path(forest["psi"])
        forest = {k: np.asarray(v) if isinstance(v, list) else v for k, v in forest.items()}

        @F.pandas_udf(T.DoubleType())
        def score(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=float)
            data = np.stack([np.asarray(v, dtype=float) for v in x])
            h = mean_path_lengths(data, forest)
            return pd.Series(-np.power(2.0, -h / norm) if norm > 0 else -np.ones(len(x)))

        from pyspark.sql import SparkSession

        active = SparkSession.getActiveSession()
        if active is not None:
            ship_package(active)
        return score

    def score(self, dataset: DataFrame) -> DataFrame:
        """Add only the score column."""
        udf = self._score_udf()
        return dataset.withColumn(self.getOrDefault("scoreCol"), udf(vector_to_array(F.col(self.getFeaturesCol()))))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.score(dataset)
        offset = self.getOrDefault("offset") if self.isDefined("offset") else float("-inf")
        s = F.col(self.getOrDefault("scoreCol"))
        return out.withColumn(self.getOrDefault("predictionCol"), F.when(s < F.lit(offset), -1).otherwise(1))
