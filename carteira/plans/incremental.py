"""Incremental and streaming jobs over purchases and credit records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.dates import month_start
from carteira.plans.scorecard import fit_development
from carteira.session import work_dir
from carteira.sources import tables
from carteira.streaming import credit_stream, rfv_stream
from carteira.streaming.summary_table import SummaryTable

BASE_CUTOFF = dt.datetime(2021, 10, 1)


def incremental_upsert(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = BASE_CUTOFF) -> DataFrame:
    """Build the customer summary from rows ingested before ``cutoff``, then merge every later
    month of arrivals as its own batch; each batch is recorded and never applied twice."""
    purchases = tables.purchases(spark, tables_dir)
    table = SummaryTable(spark, work_dir(spark, "purchase_summary"))
    table.merge(purchases.where(F.col("ingested_at") < F.lit(cutoff)), "base")
    later = purchases.where(F.col("ingested_at") >= F.lit(cutoff))
    months = [r[0] for r in later.select(month_start(F.col("ingested_at")).alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        batch = later.where(month_start(F.col("ingested_at")) == F.lit(m))
        table.merge(batch, f"ingested-{m.isoformat()}")
        table.merge(batch, f"ingested-{m.isoformat()}")  # a replay is skipped by the ledger
    return table.customers().select("ID_cliente", "DiaUltimaCompra", "Frequencia", "Valor", "Recencia")


def streaming_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFV segments maintained by a streaming job over the purchase files; a second run
    resumes from the checkpoint and finds nothing new."""
    root = work_dir(spark, "rfv_stream")
    rfv_stream.run_stream(spark, tables_dir, root, file_glob="purchases.parquet")
    rfv_stream.run_stream(spark, tables_dir, root, file_glob="purchases.parquet")
    return rfv_stream.read_segments(spark, root)


def stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score credit records as a stream with the saved scorecard, exactly once across restarts."""
    root = work_dir(spark, "credit_scoring_stream")
    model, _ = fit_development(tables.credit_records(spark, tables_dir))
    model.save(f"{root}/model")
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        credit_stream.run_stream(
            spark, tables_dir, f"{root}/model", f"{root}/scores", f"{root}/checkpoint", file_glob="credit_records.parquet"
        )
    return credit_stream.read_scores(spark, f"{root}/scores")


# Reference SQL (DuckDB dialect): the merged summary equals a full recomputation.
INCREMENTAL_UPSERT_SQL = """
WITH t AS (SELECT max(DiaCompra) AS t FROM purchases)
SELECT ID_cliente, max(DiaCompra) AS DiaUltimaCompra, count(CodigoCompra) AS Frequencia,
       CAST(coalesce(sum(ValorTotal), 0) AS DOUBLE) AS Valor,
       CAST(floor(date_diff('microsecond', max(DiaCompra), (SELECT t FROM t)) / 86400000000.0) AS BIGINT) AS Recencia
FROM purchases WHERE ID_cliente IS NOT NULL GROUP BY ID_cliente"""
