"""Scorecard jobs: fit on the development cohorts, score every record, and evaluate.

The development population is every cohort except the three latest; the latest three are
the out-of-time population. Each job fits the five-term scorecard on the development rows
(a few distributed IRLS passes) and scores with the fitted pipeline, which runs in the JVM.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import cohorts, evaluation, scorecard
from carteira.operators.ordered import running_totals
from carteira.operators.quantiles import bin_of
from carteira.plans.credit_profile import EDUCATION_MERGE
from carteira.session import work_dir
from carteira.sources import tables

FULL_MODEL = [
    "sexo", "posse_de_veiculo", "posse_de_imovel", "qtd_filhos", "tipo_renda", "educacao",
    "estado_civil", "tipo_residencia", "idade", "tempo_emprego", "qt_pessoas_residencia", "renda",
]
MEDIUM_MODEL = [
    "posse_de_imovel", "estado_civil", "tipo_residencia", "tempo_emprego", "qt_pessoas_residencia",
    "renda", "sexo", "tipo_renda",
]
POPULATIONS = ["development", "out_of_time", "all"]


def fit_development(df: DataFrame, variables=scorecard.SMALL_MODEL, extra=None):
    held = cohorts.latest_cohorts(df)
    dev = df.where(~cohorts.is_out_of_time(held))
    return scorecard.fit(dev, variables, extra_replacements=extra), held


def scored_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    """Every credit record with its scorecard score and population."""
    df = tables.credit_records(spark, tables_dir)
    model, held = fit_development(df)
    scored = model.score(df).withColumn("population", cohorts.population(held))
    return scored, held


def scored_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, _ = scored_records(spark, tables_dir)
    return scored.where((F.col("population") == "development") & F.col("score").isNotNull())


def fit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the five-term scorecard, save it with its preparation, and report coefficients."""
    df = tables.credit_records(spark, tables_dir)
    model, _ = fit_development(df)
    model.save(f"{work_dir(spark, 'scorecard_model')}/model")
    return model.coefficients()


def coefficient_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 95% confidence interval of every coefficient; one that leaves out 0 matters beyond chance."""
    model, _ = fit_development(tables.credit_records(spark, tables_dir))
    half = F.lit(NormalDist().inv_cdf(0.975)) * F.col("std_error")
    return model.coefficients().select(
        "term", "coefficient", (F.col("coefficient") - half).alias("ci_lower"), (F.col("coefficient") + half).alias("ci_upper")
    )


def nested_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit statistics of the 12-, 8- and 5-variable scorecards on the same development rows."""
    df = tables.credit_records(spark, tables_dir)
    held = cohorts.latest_cohorts(df)
    dev = df.where(~cohorts.is_out_of_time(held)).persist()
    try:
        rows = []
        for name, variables in [("full", FULL_MODEL), ("medium", MEDIUM_MODEL), ("small", scorecard.SMALL_MODEL)]:
            st = scorecard.fit(dev, variables, extra_replacements={"educacao": EDUCATION_MERGE}).fit_statistics()
            rows.append((name, int(st["parameters"]), int(st["rows"]), st["log_likelihood"], st["deviance"], st["aic"]))
    finally:
        dev.unpersist()
    return spark.createDataFrame(
        rows, "model string, parameters int, rows bigint, log_likelihood double, deviance double, aic double"
    )


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of default for every credit record (null where it cannot be scored)."""
    scored, _ = scored_records(spark, tables_dir)
    return scored.select("index", "data_ref", "mau", "score")


def _by_population(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("score").isNotNull())


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, AUC, Gini and KS on development, out-of-time and all cohorts."""
    scored, _ = scored_records(spark, tables_dir)
    counts = evaluation.score_class_counts(scored, ["population"])
    everything = counts.groupBy("score").agg(F.sum("bads").alias("bads"), F.sum("goods").alias("goods")).select(
        F.lit("all").alias("population"), "score", "bads", "goods"
    )
    stats = evaluation.rank_statistics(counts.unionByName(everything), ["population"])
    s = _by_population(scored)
    hit = ((F.col("score") > F.lit(evaluation.CUTOFF)) == F.col("mau")).cast("int")
    base = s.rollup("population").agg(
        F.grouping_id().alias("g"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("mau")).alias("bads"),
        F.sum(hit).alias("hits"),
    ).select(
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("population")).alias("population"), "n", "bads", "hits"
    )
    ok = (F.col("bads") > 0) & (F.col("bads") < F.col("n"))
    return base.join(stats, "population", "left").select(
        "population", "n", "bads", F.when(ok, F.col("hits") / F.col("n")).alias("accuracy"),
        F.when(ok, F.col("auc")).alias("auc"), F.when(ok, F.col("gini")).alias("gini"), F.when(ok, F.col("ks")).alias("ks"),
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts at the 0.068 cut-off, four rows per population."""
    scored, _ = scored_records(spark, tables_dir)
    c = evaluation.confusion_counts(scored, "population")
    cells = [(True, True, "tp"), (False, True, "fp"), (True, False, "fn"), (False, False, "tn")]
    entries = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("rows")) for a, p, n in cells]
    return c.select("population", F.explode(F.array(*entries)).alias("e")).select("population", "e.*")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1, accuracy, kappa and MCC at the cut-off, per population."""
    scored, _ = scored_records(spark, tables_dir)
    return evaluation.classification_metrics(evaluation.confusion_counts(scored, "population"), "population")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True- and false-positive rates at every distinct score of the development rows."""
    dev = scored_development(spark, tables_dir)
    c = evaluation.curve(evaluation.score_class_counts(dev))
    return c.select("threshold", "tp", "fp", F.try_divide(F.col("tp"), F.col("P")).alias("tpr"),
                    F.try_divide(F.col("fp"), F.col("Q")).alias("fpr"))


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall at every distinct score of the development rows."""
    dev = scored_development(spark, tables_dir)
    c = evaluation.curve(evaluation.score_class_counts(dev))
    return c.select("threshold", "tp", "fp", F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    F.try_divide(F.col("tp"), F.col("P")).alias("recall"))


GAINS_ORDER = ["score", "index", "data_ref", "mau"]


def gains_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored development row by ascending score: cumulative default shares and approval share."""
    dev = scored_development(spark, tables_dir).select("index", "data_ref", "score", "mau")
    g = evaluation.gains(dev, GAINS_ORDER)
    return g.select(
        "index", "data_ref", "score", "mau", "position", "cum_bads",
        (F.col("cum_bads") / F.col("N")).alias("tx_mau_acum"),
        F.try_divide(F.col("cum_bads"), F.col("B")).alias("pct_mau_acum"),
        (F.lit(1.0) - F.try_divide(F.col("cum_bads"), F.col("B"))).alias("red_mau_acum"),
        (F.col("position") / F.col("N")).alias("pct_aprovacao"),
    )


def age_band_cutoff_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each age quintile: approval share and default rate at every score cut-off."""
    dev = scored_development(spark, tables_dir).select("index", "data_ref", "score", "mau", "idade")
    edges = evaluation.equal_frequency_edges(dev, {"idade": F.col("idade")})

    banded = dev.withColumn("age_band", bin_of(F.col("idade").cast("double"), edges["idade"]))
    run = running_totals(
        banded, GAINS_ORDER, sums={"maus_ac": F.col("mau").cast("int")}, partition_by=["age_band"],
        totals={"band_rows": F.lit(1)},
    )
    freq = F.col("position") + 1
    return run.select(
        "age_band", "index", "data_ref", "score", "mau", freq.alias("freq_ac"), "maus_ac", "band_rows",
        (freq / F.col("band_rows")).alias("pct_aprovados"), (F.col("maus_ac") / freq).alias("tx_maus_pto_corte"),
    )


PROFILE_COLUMNS = [
    "variable", "bin", "lower", "upper", "rows", "share", "mean_score", "bads", "goods", "bad_rate",
    "cum_rows", "cum_bads", "cum_goods", "std_error", "band_lower", "band_upper", "var_mean",
]


def characteristic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quintile bin of tenure, age and income: shares, mean score, default rate and a t band."""
    dev = scored_development(spark, tables_dir)
    variables = {"tempo_emprego": F.coalesce(F.col("tempo_emprego"), F.lit(0.0)), "idade": F.col("idade"), "renda": F.col("renda")}
    staged = dev.select("score", "mau", *[e.cast("double").alias(v) for v, e in variables.items()])
    edges = evaluation.equal_frequency_edges(staged, {v: F.col(v) for v in variables})
    return evaluation.profile_bins(staged, {v: F.col(v) for v in variables}, edges).select(*PROFILE_COLUMNS)


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed default rate across five equal-frequency score bins."""
    dev = scored_development(spark, tables_dir).select("score", "mau")
    edges = evaluation.equal_frequency_edges(dev, {"score": F.col("score")})
    rep = evaluation.profile_bins(dev, {"score": F.col("score")}, edges)
    return rep.select("bin", "lower", "upper", "rows", "share", "mean_score", "bads", "bad_rate", "std_error",
                      "band_lower", "band_upper")


def discrimination_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, AUC, Gini and KS cohort by cohort."""
    scored, held = scored_records(spark, tables_dir)
    stats = evaluation.rank_statistics(evaluation.score_class_counts(scored, ["data_ref"]), ["data_ref"])
    s = scored.where(F.col("score").isNotNull())
    hit = ((F.col("score") > F.lit(evaluation.CUTOFF)) == F.col("mau")).cast("int")
    base = s.groupBy("data_ref").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("mau")).alias("bads"), F.sum(hit).alias("hits"))
    ok = (F.col("bads") > 0) & (F.col("bads") < F.col("n"))
    return base.join(stats, "data_ref", "left").select(
        "data_ref", (~cohorts.is_out_of_time(held)).alias("in_development"), "n", "bads",
        F.when(ok, F.col("hits") / F.col("n")).alias("accuracy"), F.when(ok, F.col("auc")).alias("auc"),
        F.when(ok, F.col("gini")).alias("gini"), F.when(ok, F.col("ks")).alias("ks"),
    )
