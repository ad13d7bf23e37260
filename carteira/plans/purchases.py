"""Summaries and the validated load of raw purchase records (``purchases.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.dates import month_start
from carteira.session import work_dir
from carteira.sources import files, tables
from carteira.sources.schemas import PURCHASES

LINE_KEY = ["ID_cliente", "CodigoCompra", "DiaCompra", "ValorTotal"]


def global_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, date span, amount range and mean, distinct customers and codes, in one pass."""
    df = tables.purchases(spark, tables_dir)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("DiaCompra").alias("first_day"),
        F.max("DiaCompra").alias("last_day"),
        F.min("ValorTotal").alias("min_value"),
        F.max("ValorTotal").alias("max_value"),
        F.avg("ValorTotal").alias("mean_value"),
        F.count_distinct("ID_cliente").alias("customers"),
        F.count_distinct("CodigoCompra").alias("codes"),
    )


def approx_distinct_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimates of distinct customers and codes per month.

    With a relative standard deviation of 1%, an estimate beyond 5% is a five-sigma event;
    each task keeps a fixed-size sketch, so the cost does not grow with the distinct count.
    """
    df = tables.purchases(spark, tables_dir)
    return (
        df.where(F.col("DiaCompra").isNotNull())
        .groupBy(month_start(F.col("DiaCompra")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("ID_cliente", rsd).alias("customers"),
            F.approx_count_distinct("CodigoCompra", rsd).alias("codes"),
        )
    )


def validate(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw purchases into clean rows and rejected rows (with a ``reason``).

    Rows without a customer or a purchase time are rejected. Among accepted rows, copies of
    the same purchase line (equal customer, code, time and amount, nulls equal) keep the
    earliest delivery. The earliest copy is found with a grouped ``min_by``-style
    aggregation (partial aggregation collapses hot copies map-side), not a window.
    """
    reason = (
        F.when(F.col("ID_cliente").isNull(), F.lit("missing customer"))
        .when(F.col("DiaCompra").isNull(), F.lit("missing purchase time"))
    )
    tagged = purchases.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    # groupBy treats null keys as equal, which is the duplicate rule wanted here
    clean = accepted.groupBy(*LINE_KEY).agg(F.min("ingested_at").alias("ingested_at"))
    clean = clean.withColumn("compra_mes", month_start(F.col("DiaCompra")))
    return clean.select(*LINE_KEY, "ingested_at", "compra_mes"), rejected


def run_validated_load(spark: SparkSession, input_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Read raw purchases with the explicit schema, write quarantine and clean tables.

    The clean table is partitioned by ``compra_mes``. Returns the written clean table.
    """
    raw = spark.read.schema(PURCHASES).parquet(input_path)
    clean, rejected = validate(raw)
    rejected.write.parquet(quarantine_path)
    files.write_partitioned(clean, clean_path, "compra_mes")
    back = spark.read.parquet(clean_path)
    return back.select(*LINE_KEY, "ingested_at", F.col("compra_mes").cast("date").alias("compra_mes"))


def validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchase table: rejected rows quarantined, re-delivered copies dropped."""
    out = work_dir(spark, "purchases_clean")
    return run_validated_load(spark, tables.table_path(tables_dir, "purchases"), f"{out}/clean", f"{out}/quarantine")


# Reference SQL (DuckDB dialect) for the jobs above.
GLOBAL_SUMMARY_SQL = """
SELECT count(*) AS rows, min(DiaCompra) AS first_day, max(DiaCompra) AS last_day,
       min(ValorTotal) AS min_value, max(ValorTotal) AS max_value, avg(ValorTotal) AS mean_value,
       count(DISTINCT ID_cliente) AS customers, count(DISTINCT CodigoCompra) AS codes
FROM purchases"""

VALIDATED_LOAD_SQL = """
SELECT ID_cliente, CodigoCompra, DiaCompra, ValorTotal, min(ingested_at) AS ingested_at,
       CAST(date_trunc('month', DiaCompra) AS DATE) AS compra_mes
FROM purchases WHERE ID_cliente IS NOT NULL AND DiaCompra IS NOT NULL
GROUP BY ID_cliente, CodigoCompra, DiaCompra, ValorTotal"""
