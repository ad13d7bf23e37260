"""Watching the scorecard after it was built: moves between risk bands and drift of the applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import cohorts, drift, evaluation
from carteira.plans.credit_profile import covariates
from carteira.plans.scorecard import scored_records


def score_band_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How credit customers move between the scorecard's five risk bands, into every cohort.

    Bands hold equally many development records; band 1 has the lowest risk.
    """
    scored, _ = scored_records(spark, tables_dir)
    development = scored.where((F.col("population") == "development") & F.col("score").isNotNull())
    edges = evaluation.equal_frequency_edges(development, {"score": F.col("score")})["score"]
    return drift.band_moves(scored, edges).select("data_ref", "band_from", "band_to", "customers", "share")


def population_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each cohort's characteristics and scores lie from those of the development records.

    Defaults play no part, so drift shows before they are known.
    """
    scored, held = scored_records(spark, tables_dir)
    development = ~cohorts.is_out_of_time(held)
    levels = drift.reference_levels(scored.where(development), [c for c in covariates(scored) if c != "population"])
    return drift.population_stability(scored, levels, development).select("data_ref", "variable", "rows", "psi")
