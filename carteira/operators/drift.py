"""How scored customers and their characteristics change from cohort to cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators import woe
from carteira.operators.cohorts import COHORT
from carteira.operators.quantiles import nearest_bin, valid_value

#: Added to both shares, so that a level missing from one population has a finite weight.
EPSILON = 1e-5


def band_moves(scored: DataFrame, edges: Sequence[float] | None, customer: str = "index", score: str = "score") -> DataFrame:
    """Moves of customers between score bands, from one cohort with a score to their next.

    ``edges`` divide the scores into bands. A customer's score in a cohort is the highest of their
    rows there. Returns the cohort moved into, ``band_from``, ``band_to``, ``customers`` and their
    ``share`` of all who came from that band. Rows without a score or customer are left out.
    """
    best = (
        scored.where(F.col(score).isNotNull() & F.col(customer).isNotNull())
        .groupBy(customer, COHORT)
        .agg(nearest_bin(F.max(score), edges).alias("band_to"))
    )
    before = F.lag("band_to").over(Window.partitionBy(customer).orderBy(COHORT))
    moves = best.withColumn("band_from", before).where(F.col("band_from").isNotNull())
    counts = moves.groupBy(COHORT, "band_from", "band_to").agg(F.count(F.lit(1)).alias("customers"))
    leaving = F.sum("customers").over(Window.partitionBy(COHORT, "band_from"))  # a row for each band
    return counts.withColumn("share", F.col("customers") / leaving)


def reference_levels(reference: DataFrame, variables: Sequence[str]) -> dict[str, Column]:
    """Levels of every variable as the reference population divides them.

    Many-valued numbers are cut into its equal-frequency bins, with values beyond its range in the
    outer bins. A missing value is null.
    """
    levels, edges = woe.screening_levels(reference, variables)
    return levels | {c: nearest_bin(valid_value(reference, c), own) for c, own in edges.items()}


def population_stability(df: DataFrame, levels: dict[str, Column], in_reference: Column) -> DataFrame:
    """Population stability index of every cohort and variable against the reference rows.

    With a and e the shares of a level in the cohort and in the reference, the index is the sum of
    (a - e) * ln(a / e) over the levels of either; missing values form a level of their own. It is 0
    for equal shares and grows with their difference. Returns the cohort, ``variable``, ``rows`` of the cohort and
    ``psi``; nothing if the reference is empty.
    """
    cohorts = df.groupBy(COHORT, in_reference.alias("reference")).count().collect()  # a row or two for each cohort
    rows: dict = {}
    for r in cohorts:
        rows[r[COHORT]] = rows.get(r[COHORT], 0) + r["count"]
    total = sum(r["count"] for r in cohorts if r["reference"])
    if not total:
        return df.sparkSession.createDataFrame([], f"{COHORT} date, variable string, rows bigint, psi double")
    entries = [F.struct(F.lit(v).alias("variable"), e.cast("string").alias("level")) for v, e in levels.items()]
    counts = (
        df.select(COHORT, in_reference.alias("reference"), F.explode(F.array(*entries)).alias("e"))
        .groupBy(COHORT, "e.variable", "e.level")
        .agg(F.count(F.lit(1)).alias("own"), F.count_if("reference").alias("expected"))
    )
    everywhere = F.explode(F.array(*[F.struct(F.lit(c).alias(COHORT), F.lit(n).cast("bigint").alias("rows")) for c, n in rows.items()]))
    # Every level meets every cohort, as one missing from a cohort counts too.
    both = (
        counts.groupBy("variable", "level")
        .agg(F.sum("expected").alias("expected"), F.map_from_entries(F.collect_list(F.struct(COHORT, "own"))).alias("found"))
        .select("variable", "level", "expected", "found", everywhere.alias("cohort"))
        .select("variable", "expected", "cohort.*", F.coalesce(F.try_element_at("found", f"cohort.{COHORT}"), F.lit(0)).alias("own"))
    )
    a, e = F.col("own") / F.col("rows"), F.col("expected") / F.lit(total)
    return both.groupBy(COHORT, "variable", "rows").agg(F.sum((a - e) * F.log((a + EPSILON) / (e + EPSILON))).alias("psi"))
