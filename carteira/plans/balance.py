"""Balancing the default classes of the development credit records with synthetic defaulters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.stats import nan_to_null
from carteira.operators.balance import oversample
from carteira.operators.cohorts import development
from carteira.sources import tables

FEATURES = ["qtd_filhos", "idade", "tempo_emprego", "qt_pessoas_residencia", "renda"]


def balance_input(df: DataFrame) -> DataFrame:
    """Development rows with income present; missing employment time counts as 0."""
    dev = development(df).where(nan_to_null(F.col("renda").cast("double")).isNotNull())
    return dev.select(
        "index",
        *[
            (F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) if c == "tempo_emprego" else F.col(c).cast("double")).alias(c)
            for c in FEATURES
        ],
        F.col("mau").cast("boolean").alias("mau"),
    )


def balance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every development row (synthetic = false) plus synthetic defaulters until both classes
    have as many rows as the goods."""
    rows = balance_input(tables.credit_records(spark, tables_dir))
    out = oversample(rows, FEATURES, "mau", keep=["index"], k=5, seed=0)
    return out.select("index", "synthetic", *FEATURES, "mau")
