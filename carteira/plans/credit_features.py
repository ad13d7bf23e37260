"""Feature preparation jobs on the credit table, fitted on the development cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import cohorts, features
from carteira.operators.quantiles import valid_value
from carteira.plans.credit_profile import CATEGORICAL, NUMERIC
from carteira.sources import tables


def _split(spark: SparkSession, tables_dir: str):
    df = tables.credit_records(spark, tables_dir)
    held = cohorts.latest_cohorts(df)
    return df, df.where(~cohorts.is_out_of_time(held)), held


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing text as 'missing_value', missing numbers as 0; ids, cohort and label untouched."""
    df = tables.credit_records(spark, tables_dir)
    return features.impute_constant(df, exclude=["mau", "data_ref", "index"])


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job tenure and income filled with medians learned on the development cohorts."""
    df, dev, _ = _split(spark, tables_dir)
    medians = features.fit_medians(dev, ["tempo_emprego", "renda"])
    return features.impute_values(df, medians).select("index", "data_ref", "tempo_emprego", "renda")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-time rows encoded with the development levels; unseen levels set no slot."""
    df, dev, held = _split(spark, tables_dir)
    levels = features.fit_levels(dev, CATEGORICAL)
    oot = df.where(cohorts.is_out_of_time(held))
    return oot.select("index", "data_ref", features.one_hot_array(levels))


def quantile_normal_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, tenure and income mapped to normal scores through the development distribution."""
    df, dev, _ = _split(spark, tables_dir)
    cols = ["idade", "tempo_emprego", "renda"]
    grids = features.fit_quantile_grid(dev, cols)
    return features.normal_scores(df, grids).select("index", "data_ref", *[f"q_{c}" for c in cols])


def _tenure_zero(df: DataFrame) -> DataFrame:
    return df.withColumn("tempo_emprego", F.coalesce(valid_value(df, "tempo_emprego"), F.lit(0.0)))


def kmeans_bin_numeric(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Ordinal bins of five numeric covariates from one-dimensional k-means centres."""
    df, dev, _ = _split(spark, tables_dir)
    centres = features.fit_kmeans_1d(_tenure_zero(dev), NUMERIC, k)
    binned = features.bin_by_centres(_tenure_zero(df), centres)
    return binned.select("index", "data_ref", *[F.col(f"b_{c}").cast("int").alias(f"b_{c}") for c in NUMERIC])


def drop_collinear(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    """Which numeric covariates survive the removal of pairs correlated above ``threshold``."""
    _, dev, _ = _split(spark, tables_dir)
    prepared = _tenure_zero(dev).where(valid_value(dev, "renda").isNotNull())
    prepared = prepared.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC], F.col("mau").cast("double").alias("mau"))
    corr = features.correlation_matrix(prepared, NUMERIC + ["mau"])
    rows = features.collinear_drops(corr, NUMERIC, "mau", threshold)
    return spark.createDataFrame(
        [(r["variable"], r["kept"], r["max_abs_corr"], r["target_corr"]) for r in rows],
        "variable string, kept boolean, max_abs_corr double, target_corr double",
    )


# Reference SQL (DuckDB dialect) for the imputers above, over a ``credit_records`` view.
def _nan_null(c: str) -> str:
    return f"(CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END)"


IMPUTE_CONSTANT_SQL = """
SELECT data_ref, index, coalesce(sexo, 'missing_value') AS sexo, coalesce(posse_de_veiculo, 'missing_value') AS posse_de_veiculo,
       coalesce(posse_de_imovel, 'missing_value') AS posse_de_imovel, coalesce(qtd_filhos, 0) AS qtd_filhos,
       coalesce(tipo_renda, 'missing_value') AS tipo_renda, coalesce(educacao, 'missing_value') AS educacao,
       coalesce(estado_civil, 'missing_value') AS estado_civil, coalesce(tipo_residencia, 'missing_value') AS tipo_residencia,
       coalesce(idade, 0) AS idade, """ + ", ".join(
    f"coalesce({_nan_null(c)}, 0.0) AS {c}" for c in ["tempo_emprego", "qt_pessoas_residencia", "renda"]
) + ", mau FROM credit_records"

IMPUTE_MEDIAN_SQL = f"""
WITH latest AS (SELECT DISTINCT data_ref FROM credit_records ORDER BY data_ref DESC LIMIT 3),
med AS (SELECT quantile_cont({_nan_null("tempo_emprego")}, 0.5) AS t, quantile_cont({_nan_null("renda")}, 0.5) AS r
        FROM credit_records WHERE data_ref NOT IN (SELECT data_ref FROM latest))
SELECT index, data_ref, coalesce({_nan_null("tempo_emprego")}, t) AS tempo_emprego, coalesce({_nan_null("renda")}, r) AS renda
FROM credit_records, med"""
