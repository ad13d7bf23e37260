"""Weight of evidence and information value of covariates against a binary label.

All covariates are screened in one pass: the table is unpivoted to
(variable, level, label) and counted with one ``groupBy`` (map-side partial aggregation),
instead of one scan per variable. Class totals per variable come from a second, tiny
aggregate joined back on the variable name, never from a window over a whole variable
(a continuous variable can have as many levels as rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.functions.stats import logit, t_quantile
from carteira.operators.quantiles import bin_of, quantile_edges, valid_value

EPSILON = 1e-5


def level_expr(df: DataFrame, name: str) -> Column:
    """A covariate as a string level; NaN and null become null (missing)."""
    return valid_value(df, name).cast("string")


def long_levels(
    df: DataFrame, levels: dict[str, Column], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per (row, variable): ``variable``, ``level``, ``bad`` (0/1), plus ``keep``."""
    entries = [F.struct(F.lit(v).alias("variable"), e.cast("string").alias("level")) for v, e in levels.items()]
    return df.select(
        *keep, F.col(label).cast("int").alias("bad"), F.explode(F.array(*entries)).alias("e")
    ).select(*keep, "bad", "e.variable", "e.level")


def level_counts(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Goods, bads and rows per (by..., variable, level), missing levels dropped."""
    return (
        long.where(F.col("level").isNotNull())
        .groupBy(*by, "variable", "level")
        .agg(
            F.sum(F.lit(1) - F.col("bad")).cast("bigint").alias("goods"),
            F.sum("bad").cast("bigint").alias("bads"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def information_value(counts: DataFrame, by: Sequence[str] = (), formula: str = "corrected") -> DataFrame:
    """Information value per (by..., variable) from level counts.

    ``corrected``: sum of (p0 - p1) * ln((p0 + e) / (p1 + e)), with p0 and p1 the level's
    shares of goods and bads. ``as_written``: the variant that computes
    ln(p0 + e / p1 + e); it is +Infinity when a level has no bads and p0 > p1.
    Null when the group has no goods or no bads.
    """
    keys = [*by, "variable"]
    totals = counts.groupBy(*keys).agg(F.sum("goods").alias("tg"), F.sum("bads").alias("tb"))
    j = counts.join(totals, keys)
    p0 = F.col("goods") / F.col("tg")
    p1 = F.col("bads") / F.col("tb")
    if formula == "corrected":
        term = (p0 - p1) * F.log((p0 + EPSILON) / (p1 + EPSILON))
    elif formula == "as_written":
        term = F.when(F.col("bads") == 0, F.when(p0 > p1, F.lit(float("inf"))).otherwise(F.lit(0.0))).otherwise(
            (p0 - p1) * F.log(p0 + F.lit(EPSILON) / p1 + F.lit(EPSILON))
        )
    else:
        raise ValueError(f"unknown formula {formula!r}")
    valid = (F.col("tg") > 0) & (F.col("tb") > 0)
    return j.groupBy(*keys).agg(
        F.when(F.min(valid.cast("int")) == 1, F.sum(F.when(valid, term))).alias("iv"),
        F.count(F.lit(1)).cast("int").alias("levels"),
    )


def screening_levels(
    df: DataFrame, covariates: Sequence[str], max_raw_levels: int = 6, n_bins: int = 5
) -> tuple[dict[str, Column], dict[str, list[float] | None]]:
    """Level expressions for screening: numeric covariates with more than ``max_raw_levels``
    distinct values are cut into ``n_bins`` equal-frequency bins (right-closed); others keep
    their raw values. Returns the expressions and the edges of the binned covariates."""
    numeric = [c for c in covariates if isinstance(df.schema[c].dataType, T.NumericType)]
    edges: dict[str, list[float] | None] = {}
    if numeric:
        distinct = df.agg(*[F.count_distinct(valid_value(df, c)).alias(c) for c in numeric]).first()
        to_bin = [c for c in numeric if distinct[c] > max_raw_levels]
        if to_bin:
            edges = quantile_edges(df, to_bin, n_bins)
    levels = {}
    for c in covariates:
        if c in edges:
            levels[c] = bin_of(valid_value(df, c).cast("double"), edges[c])
        else:
            levels[c] = level_expr(df, c)
    return levels, edges


def woe_report(counts: DataFrame, overall_rate: Column, confidence: float = 0.95) -> DataFrame:
    """Per level: bad rate with a t interval, logits and weights of evidence.

    ``counts`` holds variable, level, goods, bads, n. The t quantile is evaluated on this
    grouped table only (one row per level).
    """
    p = F.col("bads") / F.col("n")
    se = F.sqrt(p * (F.lit(1.0) - p) / F.col("n"))
    t = t_quantile(F.lit(0.5 + confidence / 2), F.col("n") - 1)
    out = counts.withColumns({"bad_rate": p, "std_error": se, "__t": t})
    out = out.withColumns(
        {
            "upper": F.col("bad_rate") + F.col("__t") * F.col("std_error"),
            "lower": F.col("bad_rate") - F.col("__t") * F.col("std_error"),
        }
    )
    overall = logit(overall_rate)
    out = out.withColumns(
        {
            "logit": logit(F.col("bad_rate")),
            "logit_upper": logit(F.col("upper")),
            "logit_lower": logit(F.col("lower")),
        }
    )
    return out.withColumns(
        {
            "woe": F.col("logit") - overall,
            "woe_upper": F.col("logit_upper") - overall,
            "woe_lower": F.col("logit_lower") - overall,
        }
    ).drop("__t")
