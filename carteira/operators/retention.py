"""Whether customers keep buying: retention by month of first purchase, and who will buy again.

Both start from clean purchase lines, so a line delivered twice counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import elapsed_days, month_start
from carteira.session import materialize

CUSTOMER = "ID_cliente"
DAY = "DiaCompra"


def amount() -> Column:
    """The purchase amount, with missing and NaN amounts as 0."""
    return F.coalesce(F.nanvl("ValorTotal", F.lit(0.0)), F.lit(0.0))


def months_between(start: Column, end: Column) -> Column:
    """Calendar months from one first day of a month to another."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """For every month of first purchase, what its customers did in each month since then.

    ``lines`` are clean purchase lines. Every cohort has a row for each month up to the latest one in
    the table, also for months in which nobody bought. No lines give no rows.
    """
    # A customer has at most one row a month from here on, however many purchases there were.
    monthly = lines.groupBy(CUSTOMER, month_start(F.col(DAY)).alias("month")).agg(F.sum(amount()).alias("value"))
    first = F.min("month").over(Window.partitionBy(CUSTOMER))
    cells = materialize(
        monthly.withColumn("cohort", first)
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("value").alias("value"))
    )
    latest = F.lit(cells.agg(F.max("month")).first()[0])
    grid = cells.where(F.col("month") == F.col("cohort")).select(
        "cohort", F.col("active").alias("customers"),
        F.explode(F.sequence(F.lit(0), months_between(F.col("cohort"), latest))).alias("month_no"),
    )
    found = cells.select("cohort", months_between(F.col("cohort"), F.col("month")).alias("month_no"), "active", "value")
    filled = grid.join(found, ["cohort", "month_no"], "left").fillna(0, ["active", "value"])
    so_far = F.sum("value").over(Window.partitionBy("cohort").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0))
    return filled.select(
        "cohort", "month_no", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"),
        "value", (so_far / F.col("customers")).alias("value_per_customer"),
    )


HABITS = ["log_recency", "log_purchases", "log_age", "log_recent", "log_value", "months", "overdue"]


def customer_habits(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How each customer bought before ``as_of``, from the lines before it alone.

    ``overdue`` compares the days since the last purchase with the customer's usual gap between
    purchases. Customers who first bought later have no row.
    """
    moment = F.lit(as_of)
    recent = F.col(DAY) >= F.lit(as_of - dt.timedelta(days=90))
    seen = lines.where(F.col(DAY) < moment).groupBy(CUSTOMER).agg(
        F.max(DAY).alias("last"), F.min(DAY).alias("first"), F.count(F.lit(1)).alias("purchases"),
        F.count_if(recent).alias("recent"), F.greatest(F.sum(amount()), F.lit(0.0)).alias("value"),
        # Bounded by the months of the table, not by the customer's purchases.
        F.size(F.collect_set(month_start(F.col(DAY)))).cast("double").alias("months"),
    )
    recency = elapsed_days(F.col("last"), moment).cast("double")
    age = elapsed_days(F.col("first"), moment).cast("double")
    gap = (age + 1) / F.col("purchases")
    return seen.select(
        CUSTOMER, F.log1p(recency).alias("log_recency"), F.log1p("purchases").alias("log_purchases"), F.log1p(age).alias("log_age"),
        F.log1p("recent").alias("log_recent"), F.log1p("value").alias("log_value"), "months",
        F.log((recency + 1) / gap).alias("overdue"),
    )


def with_return(customers: DataFrame, lines: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Add ``returned``: whether the customer has a purchase line from ``start`` until before ``end``."""
    later = lines.where((F.col(DAY) >= F.lit(start)) & (F.col(DAY) < F.lit(end))).select(CUSTOMER).distinct()
    return customers.join(later.withColumn("returned", F.lit(True)), CUSTOMER, "left").fillna(False, ["returned"])


def fit_return_model(customers: DataFrame) -> PipelineModel:
    """Logistic model of ``returned`` on the habits; slightly penalised, as habits overlap."""
    stages = [
        VectorAssembler(inputCols=HABITS, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__scaled", withMean=True),
        LogisticRegression(featuresCol="__scaled", labelCol="__label", probabilityCol="__probability",
                           rawPredictionCol="__margin", predictionCol="__prediction", regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(customers.withColumn("__label", F.col("returned").cast("double")))


def return_probability(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add the ``probability`` that the customer buys again."""
    out = model.transform(customers).withColumn("probability", vector_to_array("__probability")[1])
    return out.select(*customers.columns, "probability")
