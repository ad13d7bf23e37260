"""Whole-table profiles: missing counts, distinct counts, describe, one-hot dummies, z-scores.

Every profile is one aggregation pass whose single result row is unpivoted into one row
per column, so the table is read once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.operators.quantiles import exact_quantiles, valid_value


def _stack(row: DataFrame, entries) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def null_counts(df: DataFrame, total_name: str = "total") -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column, plus a total row."""
    aggs = [F.count_if(valid_value(df, c).isNull()).alias(c) for c in df.columns]
    row = df.agg(*aggs)
    total = sum((F.col(c) for c in df.columns), F.lit(0))
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_null")) for c in df.columns]
    entries.append(F.struct(F.lit(total_name).alias("column_name"), total.cast("bigint").alias("n_null")))
    return _stack(row, entries)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_distinct")) for c in df.columns]
    return _stack(row, entries)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    vals = {c: valid_value(df, c).cast("double") for c in columns}
    aggs = []
    for c in columns:
        aggs += [
            F.count(vals[c]).alias(f"n_{c}"),
            F.avg(vals[c]).alias(f"mean_{c}"),
            F.stddev_samp(vals[c]).alias(f"std_{c}"),
            F.min(vals[c]).alias(f"min_{c}"),
            F.max(vals[c]).alias(f"max_{c}"),
        ]
    row = df.agg(*aggs)
    qs = exact_quantiles(df, list(columns), [0.25, 0.5, 0.75])

    def lit(v):
        return F.lit(v).cast("double")

    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_{c}").alias("count"),
            F.col(f"mean_{c}").alias("mean"),
            F.when(F.col(f"n_{c}") >= 2, F.col(f"std_{c}")).alias("std"),
            F.col(f"min_{c}").alias("min"),
            lit(qs[c][0]).alias("q25"),
            lit(qs[c][1]).alias("q50"),
            lit(qs[c][2]).alias("q75"),
            F.col(f"max_{c}").alias("max"),
        )
        for c in columns
    ]
    return _stack(row, entries)


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null levels per column. Each becomes a column, so they have to fit a schema."""
    entries = [F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns]
    levels = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("v").isNotNull()).distinct()
    rows = levels.collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["c"]].append(r["v"])
    return out


def dummy_columns(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    levels: dict[str, list[str]] | None = None,
    sort_key: Callable[[str, str], object] | None = None,
) -> DataFrame:
    """``keep`` columns plus one 0/1 int column ``<column>_<level>`` per level of each column."""
    levels = levels or distinct_levels(df, columns)
    out = [F.col(k) for k in keep]
    for c in columns:
        ordered = sorted(levels[c], key=(lambda v, c=c: sort_key(c, v)) if sort_key else None)
        for v in ordered:
            out.append(F.col(c).eqNullSafe(F.lit(v)).cast("int").alias(f"{c}_{v}"))
    return df.select(*out)


def zscores(df: DataFrame, keep: Sequence[str], columns: Sequence[str], prefix: str = "z_") -> DataFrame:
    """(x - mean) / population deviation per column; 0 when the deviation is 0, null stays null."""
    stats = df.agg(
        *[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]
    ).first()
    out = [F.col(k) for k in keep]
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(m)) / F.lit(s)
        out.append(z.alias(f"{prefix}{c}"))
    return df.select(*out)
