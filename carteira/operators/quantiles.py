"""Exact quantiles and equal-frequency bins that scale past one task's memory.

Spark's ``percentile`` keeps every distinct value of a column in one aggregation buffer,
which is fine for a few thousand distinct values but not for money columns over billions
of rows. The selection here is exact and never gathers a column in one place:

1. one pass computes the non-missing count and approximate range boundaries per column
   (``percentile_approx``; bounded sketch per task);
2. every value is assigned to a range bucket and bucket sizes are counted (partial
   aggregation, a few hundred rows per column reach the driver);
3. only the buckets holding the wanted ranks are re-read, collapsed to distinct values with
   their multiplicities, and scanned in order within the bucket.

Boundaries only affect balance, never the answer. A value that fills more than one
boundary slot (a hot value) gets a bucket of its own, so duplicates never pile up in an
unbounded ordered scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_BUCKETS = 128


def bucket_count(df: DataFrame) -> int:
    """Range buckets for a table: they grow in number with ``spark.sql.shuffle.partitions``."""
    return max(MIN_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def valid_value(df: DataFrame, name: str) -> Column:
    """The column with NaN mapped to null for floating types."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def bucket_expr(col: Column, splits: Sequence[float]) -> Column:
    """Number of ``splits`` that are <= ``col``, as a balanced tree of comparisons.

    ``splits`` must be sorted ascending. Evaluation costs log2(len(splits)) comparisons
    and stays inside generated code.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col >= F.lit(splits[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(splits))


def add_buckets(df: DataFrame, specs: dict[str, tuple[Column, Sequence[float]]]) -> DataFrame:
    """Add integer bucket columns: ``specs[name] = (expression, sorted splits)``.

    The bucket is the number of splits <= the value (null stays null). Assignment uses
    MLlib's ``Bucketizer`` (a binary search in the JVM), whose generated code stays small
    however many splits and columns there are.
    """
    from pyspark.ml.feature import Bucketizer

    if not specs:
        return df
    whole = {n: F.when(specs[n][0].isNotNull(), F.lit(0)).cast("int") for n in specs if not len(specs[n][1])}
    if whole:
        df = df.withColumns(whole)
    names = [n for n in specs if n not in whole]
    if not names:
        return df
    inputs = {f"__in_{n}": specs[n][0].cast("double") for n in names}
    staged = df.withColumns(inputs)
    bucketizer = Bucketizer(
        inputCols=list(inputs),
        outputCols=[f"__out_{n}" for n in names],
        splitsArray=[[-math.inf, *specs[n][1], math.inf] for n in names],
        handleInvalid="keep",
    )
    out = bucketizer.transform(staged)
    out = out.withColumns({n: F.col(f"__out_{n}").cast("int") for n in names})
    return out.drop(*inputs, *[f"__out_{n}" for n in names])


def boundary_splits(approx: Sequence[float] | None) -> list[float]:
    """Sorted split points from approximate quantiles; repeated values get their own bucket."""
    if not approx:
        return []
    counts: dict[float, int] = {}
    for v in approx:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            continue
        counts[float(v)] = counts.get(float(v), 0) + 1
    splits = set()
    for v, c in counts.items():
        splits.add(v)
        if c > 1:
            splits.add(math.nextafter(v, math.inf))
    return sorted(splits)


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.BooleanType))


def select_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks_for: "callable",
    n_buckets: int | None = None,
) -> tuple[dict[str, int], dict[str, dict[int, tuple]]]:
    """Values at given 0-based ranks (ascending, missing values ignored) of several columns.

    ``ranks_for(column, n)`` returns the wanted ranks for a column with ``n`` non-missing
    values. Returns ``(counts, found)`` where ``found[column][rank]`` is
    ``(value, rows_below, rows_equal)``.
    """
    columns = list(columns)
    if not columns:
        return {}, {}
    integral = all(_is_integral(df.schema[c].dataType) for c in columns)
    vtype = T.LongType() if integral else T.DoubleType()
    n_buckets = n_buckets or bucket_count(df)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 20 * n_buckets)
    values = {c: valid_value(df, c).cast(vtype) for c in columns}

    # Pass 1: counts and approximate boundaries.
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(values[c]).alias(f"n{i}"))
        aggs.append(F.percentile_approx(values[c].cast("double"), probs, accuracy).alias(f"b{i}"))
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}
    splits = {c: boundary_splits(row[f"b{i}"]) for i, c in enumerate(columns)}
    wanted = {c: sorted(set(int(r) for r in ranks_for(c, counts[c]))) for c in columns}
    wanted = {c: [r for r in rs if 0 <= r < counts[c]] for c, rs in wanted.items()}
    active = [c for c in columns if wanted[c]]
    found: dict[str, dict[int, tuple]] = {c: {} for c in columns}
    if not active:
        return counts, found

    staged = add_buckets(
        df.select(*[values[c].alias(f"__v{i}") for i, c in enumerate(columns) if c in active]),
        {f"__b{i}": (F.col(f"__v{i}"), splits[c]) for i, c in enumerate(columns) if c in active},
    )
    entries = [
        F.struct(F.lit(i).alias("k"), F.col(f"__b{i}").alias("b"), F.col(f"__v{i}").alias("v"))
        for i, c in enumerate(columns)
        if c in active
    ]
    long = staged.select(F.explode(F.array(*entries)).alias("e")).select("e.k", "e.b", "e.v").where(F.col("v").isNotNull())

    # Pass 2: bucket sizes.
    sizes: dict[int, dict[int, int]] = {}
    for r in long.groupBy("k", "b").count().collect():
        sizes.setdefault(r["k"], {})[r["b"]] = r["count"]

    # Locate each wanted rank in its bucket.
    need: dict[str, list[int]] = {}
    offsets: dict[tuple[int, int], int] = {}
    index = {c: i for i, c in enumerate(columns)}
    for c in active:
        k = index[c]
        running = 0
        bucket_start = {}
        for b in sorted(sizes.get(k, {})):
            bucket_start[b] = running
            running += sizes[k][b]
        ordered = sorted(bucket_start)
        for r in wanted[c]:
            lo, hi = 0, len(ordered) - 1
            while lo < hi:
                mid = (lo + hi + 1) // 2
                if bucket_start[ordered[mid]] <= r:
                    lo = mid
                else:
                    hi = mid - 1
            b = ordered[lo]
            offsets[(k, b)] = bucket_start[b]
            need.setdefault(f"{k}:{b}", []).append(r - bucket_start[b])

    # Pass 3: ordered scan over the distinct values of the wanted buckets only. The wanted
    # (bucket, local rank) pairs form a table bounded by the number of requested ranks.
    spark = df.sparkSession
    need_rows = [(int(kb.split(":")[0]), int(kb.split(":")[1]), int(r)) for kb, rs in need.items() for r in rs]
    need_df = spark.createDataFrame(need_rows, "k int, b int, r long")
    w = Window.partitionBy("k", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = need_df.select("k", "b").distinct()
    scanned = (
        long.join(F.broadcast(keys), ["k", "b"])
        .groupBy("k", "b", "v")
        .agg(F.count(F.lit(1)).alias("m"))
        .withColumn("cum", F.sum("m").over(w))
        .withColumn("start", F.col("cum") - F.col("m"))
    )
    picked = (
        scanned.join(F.broadcast(need_df), ["k", "b"])
        .where((F.col("r") >= F.col("start")) & (F.col("r") < F.col("cum")))
        .select("k", "b", "v", "start", "m")
        .distinct()
        .collect()
    )
    for p in picked:
        c = columns[p["k"]]
        below = offsets[(p["k"], p["b"])] + p["start"]
        for r in wanted[c]:
            if below <= r < below + p["m"]:
                found[c][r] = (p["v"], below, p["m"])
    return counts, found


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], n_buckets: int | None = None
) -> dict[str, list[float | None]]:
    """Quantiles with linear interpolation between order statistics at ``(n - 1) * q``.

    This is the definition used by pandas ``quantile`` and DuckDB ``quantile_cont``.
    NaN and null are ignored; a column with no values gives ``None`` quantiles.
    """

    def ranks(_c, n):
        out = []
        for q in probs:
            pos = (n - 1) * q
            out += [math.floor(pos), math.ceil(pos)]
        return out

    counts, found = select_ranks(df, columns, ranks, n_buckets)
    result = {}
    for c in columns:
        n = counts[c]
        vals = []
        for q in probs:
            if n == 0:
                vals.append(None)
                continue
            pos = (n - 1) * q
            lo, hi = math.floor(pos), math.ceil(pos)
            v_lo, v_hi = float(found[c][lo][0]), float(found[c][hi][0])
            vals.append(v_lo + (pos - lo) * (v_hi - v_lo) if hi != lo else v_lo)
        result[c] = vals
    return result


def quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int = 5, n_buckets: int | None = None
) -> dict[str, list[float] | None]:
    """Equal-frequency bin edges: quantiles 0, 1/n, ..., 1, repeated edges kept once.

    A column with fewer than two distinct edges (constant or empty) gives ``None``.
    """
    probs = [i / n_bins for i in range(n_bins + 1)]
    qs = exact_quantiles(df, columns, probs, n_buckets)
    edges = {}
    for c, vals in qs.items():
        if vals[0] is None:
            edges[c] = None
            continue
        uniq = sorted(set(vals))
        edges[c] = uniq if len(uniq) >= 2 else None
    return edges


def bin_of(col: Column, edges: Sequence[float] | None) -> Column:
    """1-based bin of ``col`` for right-closed bins over ``edges``; the first bin holds the minimum.

    A value equal to an inner edge falls in the lower bin. Values outside the outer edges,
    missing values and a missing edge list give null.
    """
    if not edges:
        return F.lit(None).cast("int")
    inner = list(edges[1:-1])
    # number of inner edges strictly below the value: count of inner edges <= value, minus ties
    below = F.lit(0)
    for e in inner:
        below = below + F.when(col > F.lit(e), 1).otherwise(0)
    inside = col.isNotNull() & (col >= F.lit(edges[0])) & (col <= F.lit(edges[-1]))
    if isinstance(col, Column):
        inside = inside & ~F.isnan(col.cast("double"))
    return F.when(inside, (below + 1).cast("int"))


def nearest_bin(col: Column, edges: Sequence[float] | None) -> Column:
    """Bin of ``col`` as in ``bin_of``, with values beyond the outer edges in the outer bins.

    Missing values have no bin. Without edges, as of a constant column, all other values share bin 1.
    """
    present = col.isNotNull() & ~F.isnan(col.cast("double"))
    if not edges:
        return F.when(present, F.lit(1))
    inside = F.least(F.greatest(col, F.lit(edges[0])), F.lit(edges[-1]))
    return F.when(present, bin_of(inside, edges))
