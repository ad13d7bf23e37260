"""Jobs on what the scorecard's decisions mean for applicants and for the lender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import cohorts, decisions, evaluation, models
from carteira.operators.quantiles import nearest_bin
from carteira.plans.scorecard import fit_development, scored_records
from carteira.session import materialize
from carteira.sources import tables

APPROVAL_TARGETS = range(10, 100, 10)


def cutoff_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cutoffs for approval targets, set on the development cohorts and tried on the later ones."""
    scored = materialize(scored_records(spark, tables_dir)[0].select("population", "score", "mau"))
    cutoffs = decisions.approval_cutoffs(scored.where(F.col("population") == "development"), APPROVAL_TARGETS)
    return decisions.approvals(scored, cutoffs, "population")


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two characteristics that count most against every applicant whom the scorecard rejects."""
    records = tables.credit_records(spark, tables_dir)
    card, held = fit_development(records)
    rejected = card.score(records).where(F.col("score") > F.lit(evaluation.CUTOFF))
    penalised = card.with_penalties(rejected, records.where(~cohorts.is_out_of_time(held)))
    return decisions.main_reasons(penalised).select(
        "index", "data_ref", "score", "reason_1", "penalty_1", "reason_2", "penalty_2"
    )


def scorecard_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether men and women, marital groups and age groups are approved alike in the latest cohorts."""
    scored, _ = scored_records(spark, tables_dir)
    latest = materialize(
        scored.where((F.col("population") == "out_of_time") & F.col("score").isNotNull())
        .select("sexo", "estado_civil", "idade", "score", "mau")
    )
    edges = evaluation.equal_frequency_edges(latest, {"idade": F.col("idade")})["idade"]
    attributes = {"sexo": F.col("sexo"), "estado_civil": F.col("estado_civil"), "idade": nearest_bin(F.col("idade"), edges)}
    return decisions.group_treatment(latest, attributes)


def scorecard_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom the scorecard and a boosted classifier would approve in the latest cohorts, and who of them defaults.

    Both learn from the earlier cohorts and approve equally many, so the better model is the one with
    fewer defaults among those that it alone approves.
    """
    records = tables.credit_records(spark, tables_dir)
    card, held = fit_development(records)
    latest = cohorts.is_out_of_time(held)
    boosted = models.train(records.where(~latest), "gradient_boosting")
    by_card = card.score(records.where(latest), "card_score").where(F.col("card_score").isNotNull())
    both = materialize(
        models.scored(boosted.model, by_card)
        .select("mau", (F.col("card_score") <= F.lit(evaluation.CUTOFF)).alias("scorecard_approves"), F.col("score").alias("risk"))
    )
    approved = both.where("scorecard_approves").count()
    decided = decisions.lowest(both, "risk", approved, "boosted_approves")
    return decided.groupBy("scorecard_approves", "boosted_approves").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("mau").alias("bads"), (F.count_if("mau") / F.count(F.lit(1))).alias("bad_rate")
    )
