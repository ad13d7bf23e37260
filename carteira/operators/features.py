"""Feature preparation fitted on one population and applied to any other.

Each ``fit_*`` computes a bounded set of statistics with Spark (medians, level lists,
quantile grids, centres, correlations) and returns them as plain values; each ``apply``
is a projection of column expressions, so applying needs no shuffle and never touches
Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.functions.stats import normal_quantile
from carteira.operators.quantiles import add_buckets, exact_quantiles, valid_value
from carteira.session import materialize

MISSING_TEXT = "missing_value"
#: Groups of neighbouring values whose sums the driver holds while k-means runs.
GROUPS = 100_000


def impute_constant(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Missing text becomes ``missing_value``; missing numbers (null or NaN) become 0."""
    out = {}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            out[f.name] = F.coalesce(F.col(f.name), F.lit(MISSING_TEXT))
        elif isinstance(f.dataType, T.NumericType):
            out[f.name] = F.coalesce(valid_value(df, f.name), F.lit(0).cast(f.dataType))
    return df.withColumns(out)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count), NaN and null ignored."""
    qs = exact_quantiles(df, list(columns), [0.5])
    return {c: v[0] for c, v in qs.items()}


def impute_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(valid_value(df, c), F.lit(v)) for c, v in values.items()})


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null levels per column, sorted by code point."""
    from carteira.operators.profile import distinct_levels

    levels = distinct_levels(df, columns)
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_array(levels: dict[str, list[str]], name: str = "onehot") -> Column:
    """An int array with one slot per fitted level, variables in order; unseen or null sets none."""
    slots = [F.col(c).eqNullSafe(F.lit(v)).cast("int") for c, vs in levels.items() for v in vs]
    return F.array(*slots).alias(name)


def fit_quantile_grid(df: DataFrame, columns: Sequence[str], n_quantiles: int = 1000) -> dict[str, list[float] | None]:
    probs = [i / (n_quantiles - 1) for i in range(n_quantiles)]
    return exact_quantiles(df, list(columns), probs)


def _grid_runs(grid: list[float]) -> tuple[list[float], list[int], list[int]]:
    """Distinct grid values with the first and last grid index of each run."""
    values, first, last = [], [], []
    for i, g in enumerate(grid):
        if values and g == values[-1]:
            last[-1] = i
        else:
            values.append(g)
            first.append(i)
            last.append(i)
    return values, first, last


def normal_scores(df: DataFrame, grids: dict[str, list[float] | None], prefix: str = "q_", clip: float = 1e-7) -> DataFrame:
    """Map each column through its empirical distribution (piecewise linear over the grid) to
    a standard normal score; a run of equal grid values maps to the middle of its levels.

    The grid position is found by a binary search (``Bucketizer``); the grid itself is a
    lookup table of at most ``len(grid) + 1`` rows per column, broadcast to the join.
    """
    spark = df.sparkSession
    out = df
    names = []
    for c, grid in grids.items():
        name = f"{prefix}{c}"
        names.append(name)
        if not grid or grid[0] is None:
            out = out.withColumn(name, F.lit(None).cast("double"))
            continue
        values, first, last = _grid_runs(grid)
        top = float(len(grid) - 1)
        m = len(values)
        rows = []
        for b in range(m + 1):
            if b == 0:
                rows.append((b, None, None, 0.0, 0.0))
            else:
                k = b - 1
                nxt = values[k + 1] if k + 1 < m else None
                rows.append((b, float(values[k]), None if nxt is None else float(nxt), (first[k] + last[k]) / 2.0, float(last[k])))
        lookup = spark.createDataFrame(rows, "__qb int, __u double, __un double, __mid double, __last double")
        bucket = f"__qb_{c}"
        staged = add_buckets(out, {bucket: (valid_value(out, c), values)})
        joined = staged.join(F.broadcast(lookup.withColumnRenamed("__qb", bucket)), bucket, "left")
        x = valid_value(joined, c).cast("double")
        level = (
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.col(bucket) == 0, F.lit(0.0))
            .when(x == F.col("__u"), F.col("__mid"))
            .when(F.col("__un").isNull(), F.lit(top))
            .otherwise(F.col("__last") + (x - F.col("__u")) / (F.col("__un") - F.col("__u")))
        )
        cdf = F.least(F.greatest(level / F.lit(top), F.lit(clip)), F.lit(1 - clip))
        staged = joined.withColumn("__cdf", F.when(x.isNotNull(), cdf)).drop(bucket, "__u", "__un", "__mid", "__last")
        out = staged.withColumn(name, normal_quantile(F.col("__cdf"))).drop("__cdf")
    return out


class SortedSums:
    """Counts and sums of a column's values between any borders.

    ``values`` has ``c`` (the column), ``x`` (each distinct value once) and ``n`` (its rows). The
    driver holds the sums of about ``GROUPS`` groups of neighbouring values, however many values
    there are, and fetches the values of a group only while a border cuts it.
    """

    def __init__(self, values: DataFrame):
        size = math.ceil(values.count() / GROUPS) or 1
        ranges = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = values.repartitionByRange(ranges, "c", "x").withColumn("range", F.spark_partition_id())
        place = F.row_number().over(Window.partitionBy("c", "range").orderBy("x")) - 1
        self.values = materialize(ranged.withColumn("part", F.floor(place / size)))
        groups = self.values.groupBy("c", "range", "part").agg(
            F.min("x").alias("least"), F.max("x").alias("most"), F.sum("n").alias("n"), F.sum(F.col("x") * F.col("n")).alias("total")
        ).withColumn("mean", F.least(F.greatest(F.col("total") / F.col("n"), "least"), "most"))
        self.groups = {c: own.sort_values("least") for c, own in groups.toArrow().to_pandas().groupby("c")}
        # Long doubles, as the sum of a few values is a difference of two large totals.
        self.before = {
            c: np.vstack([np.zeros(2), np.cumsum(own[["n", "total"]].to_numpy(np.longdouble), axis=0)]) for c, own in self.groups.items()
        }
        self.cut: dict[tuple, pd.DataFrame] = {}

    def between(self, borders: dict[str, list[float]], whole: bool) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Counts and sums of the values below the first border, between the others and from the last one on.

        With ``whole`` no group is cut: all its values count as their mean.
        """
        below, cut = {c: [self.before[c][0]] for c in borders}, []
        for c, own in borders.items():
            for border in own:
                at = int(np.searchsorted(self.groups[c]["mean" if whole else "least"], border))
                if not whole and at and self.groups[c]["most"].iloc[at - 1] >= border:
                    at -= 1
                    cut.append((c, len(below[c]), border, (c, *self.groups[c][["range", "part"]].iloc[at].tolist())))
                below[c].append(self.before[c][at])
            below[c].append(self.before[c][-1])
        self._fetch({key for *_, key in cut})
        for c, i, border, key in cut:
            own = self.cut[key][self.cut[key]["x"] < border]
            below[c][i] = below[c][i] + [own["n"].sum(), (own["x"] * own["n"]).sum()]
        return {c: tuple(np.diff(np.array(rows), axis=0).T) for c, rows in below.items()}

    def _fetch(self, wanted: set[tuple]) -> None:
        """Hold the values of exactly the wanted groups."""
        missing = wanted - self.cut.keys()
        self.cut = {key: own for key, own in self.cut.items() if key in wanted}
        if missing:
            keys = self.values.sparkSession.createDataFrame(sorted(missing), "c string, range int, part long")
            rows = self.values.join(F.broadcast(keys), ["c", "range", "part"]).toArrow().to_pandas()
            self.cut |= dict(iter(rows.groupby(["c", "range", "part"])))


def fit_kmeans_1d(
    df: DataFrame, columns: Sequence[str], k: int = 5, max_iter: int = 1000
) -> dict[str, list[float]]:
    """One-dimensional k-means (Lloyd) per column, all columns in one pass per iteration.

    Starts from evenly spaced exact quantiles, assigns values to the nearest centre and
    recomputes means until no value changes its centre: at the end every value is nearest its
    own centre and every centre is the mean of its values. Iterations work on the sums of small
    groups of neighbouring values, and read only those values whose group a border cuts. ``k`` is capped by the number of distinct
    values. Raises an error if values still move after ``max_iter`` iterations.
    """
    cols = list(columns)
    narrow = df.select(*[valid_value(df, c).cast("double").alias(c) for c in cols])
    entries = [F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").alias("x")) for c in cols]
    values = materialize(
        narrow.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("x is not null")
        .groupBy("c", "x").agg(F.count(F.lit(1)).alias("n"))
    )
    distinct = {r["c"]: r["count"] for r in values.groupBy("c").count().collect()}
    starts = exact_quantiles(narrow, cols, [(i + 0.5) / k for i in range(k)])
    centres: dict[str, list[float]] = {}
    for c in cols:
        wanted = min(k, distinct.get(c, 0))
        init = sorted({v for v in starts[c] if v is not None})
        if len(init) < wanted:
            least = [r["x"] for r in values.where(F.col("c") == c).orderBy("x").limit(k).collect()]
            init = sorted([*init, *[v for v in least if v not in init][: wanted - len(init)]])
        centres[c] = init
    sums = SortedSums(values)
    # Whole groups first, which needs no further look at the values, then every value by itself.
    for whole in (True, False):
        sizes = None
        for _ in range(max_iter):
            inside = sums.between({c: midpoints(m) for c, m in centres.items() if m}, whole)
            # Centres divide the line into intervals: equal sizes mean that no value has moved.
            now = {c: counts.tolist() for c, (counts, _) in inside.items()}
            if now == sizes:
                break
            sizes = now
            for c, (counts, totals) in inside.items():
                centres[c] = sorted(float(t / n) if n else m for m, n, t in zip(centres[c], counts, totals, strict=True))
        else:
            if not whole:
                raise RuntimeError(f"k-means has not settled after {max_iter} iterations")
    return centres


def midpoints(centres: Sequence[float]) -> list[float]:
    cs = sorted(centres)
    return [(a + b) / 2 for a, b in zip(cs, cs[1:])]


def bin_by_centres(df: DataFrame, centres: dict[str, list[float]], prefix: str = "b_") -> DataFrame:
    """0-based bin of the nearest centre; a value exactly on a midpoint goes to the upper bin."""
    specs = {f"{prefix}{c}": (valid_value(df, c), midpoints(cs)) for c, cs in centres.items()}
    return add_buckets(df, specs)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> dict[tuple[str, str], float | None]:
    """Pearson correlations of all pairs in one pass (rows with a missing value left out by the caller)."""
    cols = list(columns)
    aggs = [F.corr(a, b).alias(f"{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    row = df.agg(*aggs).first()
    out = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i < j:
                v = row[f"{i}_{j}"]
                v = None if v is None or v != v else float(v)
                out[(a, b)] = out[(b, a)] = v
    return out


def collinear_drops(corr: dict[tuple[str, str], float | None], features: Sequence[str], target: str,
                    threshold: float = 0.95) -> list[dict]:
    """For each pair above ``threshold`` drop the feature less correlated with the target
    (the later one on a tie). Works on the small correlation matrix."""
    feats = list(features)
    dropped = set()
    for i, a in enumerate(feats):
        for b in feats[i + 1:]:
            r = corr.get((a, b))
            if r is not None and abs(r) > threshold:
                ra, rb = abs(corr.get((a, target)) or 0.0), abs(corr.get((b, target)) or 0.0)
                dropped.add(b if ra >= rb else a)
    out = []
    for a in feats:
        others = [abs(corr[(a, b)]) for b in feats if b != a and corr.get((a, b)) is not None]
        out.append({"variable": a, "kept": a not in dropped, "max_abs_corr": max(others) if others else None,
                    "target_corr": corr.get((a, target))})
    return out
