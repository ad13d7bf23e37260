"""Credit decisions that follow from a score: cutoffs for approval targets, treatment of groups, reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.evaluation import CUTOFF
from carteira.operators.ordered import running_totals
from carteira.operators.quantiles import select_ranks


def approval_cutoffs(scored: DataFrame, targets: Sequence[int], score: str = "score") -> dict[int, float]:
    """For each target, the smallest score at or below which lie at least that percentage of the rows.

    Rows without a score don't count. Without any score there are no cutoffs.
    """
    def rank(target: int, n: int) -> int:
        return max(-(-target * n // 100), 1) - 1

    counts, found = select_ranks(scored, [score], lambda _, n: [rank(t, n) for t in targets])
    return {t: found[score][rank(t, counts[score])][0] for t in targets} if counts[score] else {}


def approvals(scored: DataFrame, cutoffs: dict[int, float], group: str, label: str = "mau", score: str = "score") -> DataFrame:
    """What each cutoff does to every group: rows approved, their share, and the defaults among them."""
    entries = [F.struct(F.lit(t).alias("target"), F.lit(c).alias("cutoff")) for t, c in cutoffs.items()]
    if not entries:
        return scored.sparkSession.createDataFrame(
            [], f"target int, {group} string, cutoff double, rows bigint, approved bigint, approval_share double, bads bigint, bad_rate double"
        )
    # Equal scores are counted first, so the table isn't repeated for every target.
    counts = scored.where(F.col(score).isNotNull()).groupBy(group, score).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(label).alias("bad")
    )
    approved = F.col(score) <= F.col("cutoff")
    totals = counts.select(group, score, "n", "bad", F.inline(F.array(*entries))).groupBy("target", group, "cutoff").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(approved, F.col("n")).otherwise(0)).alias("approved"),
        F.sum(F.when(approved, F.col("bad")).otherwise(0)).alias("bads"),
    )
    return totals.select(
        "target", group, "cutoff", "rows", "approved", (F.col("approved") / F.col("rows")).alias("approval_share"),
        "bads", F.try_divide("bads", "approved").alias("bad_rate"),
    )


def group_treatment(scored: DataFrame, attributes: dict[str, Column], label: str = "mau", score: str = "score",
                    cutoff: float = CUTOFF) -> DataFrame:
    """How a cutoff treats the levels of each attribute, above all those who repay.

    ``relative_share`` compares a level's approval share with the best-treated level of its attribute.
    """
    entries = [F.struct(F.lit(a).alias("attribute"), e.cast("string").alias("level")) for a, e in attributes.items()]
    approved = F.col(score) <= F.lit(cutoff)
    counts = (
        scored.where(F.col(score).isNotNull())
        .select(approved.alias("approved"), F.col(label).alias("bad"), F.inline(F.array(*entries)))
        .groupBy("attribute", "level")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("approved").alias("approved"),
             F.count_if(~F.col("bad")).alias("goods"), F.count_if(~F.col("bad") & ~F.col("approved")).alias("goods_rejected"))
        .withColumn("approval_share", F.col("approved") / F.col("rows"))
    )
    best = F.max("approval_share").over(Window.partitionBy("attribute"))  # a row for each level
    return counts.select(
        "attribute", "level", "rows", "approved", "approval_share", F.try_divide(F.col("approval_share"), best).alias("relative_share"),
        "goods", "goods_rejected", F.try_divide("goods_rejected", "goods").alias("good_rejection_rate"),
    )


def main_reasons(penalised: DataFrame, count: int = 2) -> DataFrame:
    """Add the variables with the largest penalties: ``reason_1``, ``penalty_1`` and so on.

    Equal penalties are ordered by name. Only penalties above 0 are reasons; the rest are null.
    """
    against = F.filter(F.map_entries("penalties"), lambda e: e["value"] > 0)
    ranked = F.array_sort(F.transform(against, lambda e: F.struct((-e["value"]).alias("rank"), e["key"].alias("variable"))))
    out = penalised.withColumn("__ranked", ranked)
    for i in range(1, count + 1):
        reason = F.get("__ranked", F.lit(i - 1))
        out = out.withColumns({f"reason_{i}": reason["variable"], f"penalty_{i}": -reason["rank"]})
    return out.drop("__ranked", "penalties")


def lowest(df: DataFrame, score: str, count: int, name: str) -> DataFrame:
    """Mark exactly ``count`` rows with the lowest scores in a boolean column; equal rows at the boundary are drawn by lot."""
    ordered = running_totals(df, [score], position="__place")
    return ordered.withColumn(name, F.col("__place") < F.lit(count)).drop("__place")
