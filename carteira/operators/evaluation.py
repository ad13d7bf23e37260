"""Evaluation of a score against a binary label: confusion counts, rates, ROC, AUC, KS,
gains and cut-off tables, calibration and characteristic profiles.

Curves and rank statistics work on the table of distinct scores with their class counts
(partial aggregation collapses tied scores, so a hot score costs one row), followed by the
running sums of ``carteira.operators.ordered``. Nothing is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.stats import t_quantile
from carteira.operators.ordered import running_totals
from carteira.operators.quantiles import bin_of, quantile_edges

CUTOFF = 0.068


def confusion_counts(scored: DataFrame, group: str, label: str = "mau", score: str = "score",
                     cutoff: float = CUTOFF, all_name: str = "all") -> DataFrame:
    """TP, FP, FN, TN per group plus an overall row (a rollup), predicted bad when score > cutoff."""
    pred = F.col(score) > F.lit(cutoff)
    act = F.col(label)
    r = scored.where(F.col(score).isNotNull()).rollup(group).agg(
        F.grouping_id().alias("__g"),
        F.count_if(act & pred).alias("tp"),
        F.count_if(~act & pred).alias("fp"),
        F.count_if(act & ~pred).alias("fn"),
        F.count_if(~act & ~pred).alias("tn"),
    )
    return r.select(
        F.when(F.col("__g") == 1, F.lit(all_name)).otherwise(F.col(group).cast("string")).alias(group),
        "tp", "fp", "fn", "tn",
    )


def classification_metrics(counts: DataFrame, group: str) -> DataFrame:
    """Precision, recall, F1, accuracy, kappa and MCC from confusion counts; null on zero denominators."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    f1 = F.try_divide(F.lit(2.0) * precision * recall, precision + recall)
    accuracy = F.try_divide(tp + tn, n)
    pe = F.try_divide((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    kappa = F.try_divide(accuracy - pe, F.lit(1.0) - pe)
    mcc = F.try_divide(tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))
    return counts.select(group, precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                         accuracy.alias("accuracy"), kappa.alias("kappa"), mcc.alias("mcc"))


def score_class_counts(scored: DataFrame, groups: Sequence[str] = (), label: str = "mau", score: str = "score") -> DataFrame:
    """Bads and goods per (groups..., distinct score)."""
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(*groups, F.col(score).alias("score"))
        .agg(F.count_if(F.col(label)).alias("bads"), F.count_if(~F.col(label)).alias("goods"))
    )


def rank_statistics(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Exact AUC (ties count one half), Gini and KS per group from distinct-score class counts."""
    run = running_totals(
        counts, ["score"], sums={"cb": F.col("bads"), "cg": F.col("goods")},
        partition_by=groups, totals={"P": F.col("bads"), "Q": F.col("goods")},
    )
    below_goods = F.col("cg") - F.col("goods")
    auc_term = F.col("bads") * (below_goods + F.lit(0.5) * F.col("goods"))
    gap = F.abs(F.try_divide(F.col("cb"), F.col("P")) - F.try_divide(F.col("cg"), F.col("Q")))
    agg = run.groupBy(*groups).agg(
        F.first("P").alias("P"), F.first("Q").alias("Q"),
        F.sum(auc_term.cast("double")).alias("__auc"), F.max(gap).alias("__ks"),
    )
    ok = (F.col("P") > 0) & (F.col("Q") > 0)
    auc = F.when(ok, F.col("__auc") / (F.col("P").cast("double") * F.col("Q").cast("double")))
    return agg.select(*groups, auc.alias("auc"), (F.lit(2.0) * auc - 1).alias("gini"), F.when(ok, F.col("__ks")).alias("ks"))


def population_summary(scored: DataFrame, group: str, label: str = "mau", score: str = "score",
                       cutoff: float = CUTOFF) -> DataFrame:
    """n, bads, accuracy at the cut-off per group value."""
    s = scored.where(F.col(score).isNotNull())
    return s.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label)).alias("bads"),
        F.avg(((F.col(score) > F.lit(cutoff)) == F.col(label)).cast("double")).alias("accuracy_raw"),
    )


def curve(counts: DataFrame) -> DataFrame:
    """Per distinct score threshold s: tp, fp (rows with score >= s), and class totals P, Q."""
    run = running_totals(
        counts, ["score"], sums={"tp": F.col("bads"), "fp": F.col("goods")},
        totals={"P": F.col("bads"), "Q": F.col("goods")}, descending_first=True,
    )
    return run.select(F.col("score").alias("threshold"), "tp", "fp", "P", "Q")


def gains(scored: DataFrame, order: Sequence[str], label: str = "mau") -> DataFrame:
    """Per row in ``order``: position, running bads, and the totals N and B."""
    bad = F.col(label).cast("int")
    return running_totals(scored, order, sums={"cum_bads": bad}, totals={"N": F.lit(1), "B": bad})


def profile_bins(scored: DataFrame, variables: dict[str, Column], edges: dict[str, list[float] | None],
                 label: str = "mau", score: str = "score") -> DataFrame:
    """Rows, mean score, bads, goods and variable mean per (variable, bin), with edges."""
    entries = [
        F.struct(F.lit(v).alias("variable"), bin_of(e.cast("double"), edges[v]).alias("bin"), e.cast("double").alias("x"))
        for v, e in variables.items()
    ]
    long = scored.select(F.col(score).alias("__s"), F.col(label).alias("__y"), F.explode(F.array(*entries)).alias("e")).select("__s", "__y", "e.*")
    agg = long.where(F.col("bin").isNotNull()).groupBy("variable", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("__s").alias("mean_score"),
        F.count_if(F.col("__y")).alias("bads"),
        F.count_if(~F.col("__y")).alias("goods"),
        F.avg("x").alias("var_mean"),
    )
    lo_map, hi_map = [], []
    for v, es in edges.items():
        for k in range(1, len(es or [])):
            lo_map += [F.lit(f"{v}:{k}"), F.lit(float(es[k - 1]))]
            hi_map += [F.lit(f"{v}:{k}"), F.lit(float(es[k]))]
    key = F.concat_ws(":", F.col("variable"), F.col("bin").cast("string"))
    lower = F.try_element_at(F.create_map(*lo_map), key) if lo_map else F.lit(None).cast("double")
    upper = F.try_element_at(F.create_map(*hi_map), key) if hi_map else F.lit(None).cast("double")
    # the grouped table has one row per bin: a window per variable over it is small
    w = Window.partitionBy("variable")
    run = Window.partitionBy("variable").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = agg.withColumns(
        {
            "bin": F.col("bin").cast("int"),
            "lower": lower,
            "upper": upper,
            "share": F.col("rows") / F.sum("rows").over(w),
            "bad_rate": F.col("bads") / F.col("rows"),
            "cum_rows": F.sum("rows").over(run),
            "cum_bads": F.sum("bads").over(run),
            "cum_goods": F.sum("goods").over(run),
        }
    )
    out = out.withColumn("std_error", F.sqrt(F.col("bad_rate") * (F.lit(1.0) - F.col("bad_rate")) / F.col("rows")))
    dof = F.col("rows") - 1
    return out.withColumns(
        {
            "band_lower": F.col("mean_score") + t_quantile(F.lit(0.025), dof) * F.col("std_error"),
            "band_upper": F.col("mean_score") + t_quantile(F.lit(0.975), dof) * F.col("std_error"),
        }
    )


def equal_frequency_edges(df: DataFrame, variables: dict[str, Column], n_bins: int = 5) -> dict[str, list[float] | None]:
    staged = df.select(*[e.cast("double").alias(v) for v, e in variables.items()])
    return quantile_edges(staged, list(variables), n_bins)
