"""Jobs on customer loyalty over ``purchases.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from carteira.operators import retention
from carteira.plans.purchases import validate
from carteira.session import materialize, work_dir
from carteira.sources import tables

# The quarter to learn from, the quarter to predict, and its end.
LEARN_FROM = dt.datetime(2021, 4, 1)
PREDICT_FROM = dt.datetime(2021, 7, 1)
PREDICT_UNTIL = dt.datetime(2021, 10, 1)


def purchase_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each starting month still buy, month by month, and what they have spent so far."""
    lines, _ = validate(tables.purchases(spark, tables_dir))
    return retention.cohort_retention(lines)


def train_return_model(lines: DataFrame, model_path: str, start: dt.datetime = LEARN_FROM, end: dt.datetime = PREDICT_FROM) -> None:
    """Learn who buys again from ``start`` until ``end``, given what they did before, and save the model."""
    customers = retention.with_return(retention.customer_habits(lines, start), lines, start, end)
    # The solver reads the rows once for every iteration.
    retention.fit_return_model(materialize(customers)).save(model_path)


def repurchase_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each customer buys again within three months, for win-back offers.

    The model learns from the quarter before and is saved for scoring later customers. ``returned``
    says what the customer did in the end; it has no part in the probability.
    """
    lines = materialize(validate(tables.purchases(spark, tables_dir))[0].select(retention.CUSTOMER, retention.DAY, "ValorTotal"))
    model_path = f"{work_dir(spark, 'return_model')}/model"
    train_return_model(lines, model_path)
    scored = retention.return_probability(PipelineModel.load(model_path), retention.customer_habits(lines, PREDICT_FROM))
    return retention.with_return(scored, lines, PREDICT_FROM, PREDICT_UNTIL).select(retention.CUSTOMER, "probability", "returned")


# Reference SQL (DuckDB dialect).
PURCHASE_RETENTION_SQL = """
WITH lines AS (
  SELECT DISTINCT ID_cliente, CodigoCompra, DiaCompra, ValorTotal FROM purchases
  WHERE ID_cliente IS NOT NULL AND DiaCompra IS NOT NULL),
dated AS (
  SELECT ID_cliente, CAST(date_trunc('month', DiaCompra) AS DATE) AS month,
         CASE WHEN ValorTotal IS NULL OR isnan(ValorTotal) THEN 0 ELSE ValorTotal END AS value,
         CAST(date_trunc('month', min(DiaCompra) OVER (PARTITION BY ID_cliente)) AS DATE) AS cohort
  FROM lines),
sizes AS (SELECT cohort, count(DISTINCT ID_cliente) AS customers FROM dated GROUP BY cohort),
grid AS (
  SELECT cohort, customers, CAST(unnest(range(date_diff('month', cohort, (SELECT max(month) FROM dated)) + 1)) AS INTEGER) AS month_no
  FROM sizes),
found AS (
  SELECT cohort, date_diff('month', cohort, month) AS month_no, count(DISTINCT ID_cliente) AS active, sum(value) AS value
  FROM dated GROUP BY ALL)
SELECT cohort, month_no, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention,
       coalesce(value, 0) AS value,
       sum(coalesce(value, 0)) OVER (PARTITION BY cohort ORDER BY month_no) / customers AS value_per_customer
FROM grid LEFT JOIN found USING (cohort, month_no)"""
