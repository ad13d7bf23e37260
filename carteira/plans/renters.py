"""Merging the rental accounts of one person (``renter.parquet``, ``payment.parquet``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.session import work_dir
from carteira.sources import tables

IDENTITY = ["first_name", "last_name", "email"]


def plain(column: str) -> Column:
    """A text without outer white space and in small letters."""
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def surviving_accounts(renter: DataFrame) -> DataFrame:
    """Every account (``account_id``) with the one that it is merged into (``customer_id``).

    Accounts with the same names and e-mail belong to one person, whose smallest number survives.
    An account without an e-mail stays on its own.
    """
    known = renter.select(F.col("customer_id").alias("account_id"), *[plain(c).alias(c) for c in IDENTITY])
    has_email = F.coalesce(F.col("email"), F.lit("")) != ""
    people = known.where(has_email).groupBy(*IDENTITY).agg(F.min("account_id").alias("customer_id"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"p.{c}")) for c in IDENTITY]
    merged = known.where(has_email).alias("a").join(people.alias("p"), same).select("account_id", "customer_id")
    return merged.unionByName(known.where(~has_email).select("account_id", F.col("account_id").alias("customer_id")))


def rebooked_payments(payment: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payments on the surviving accounts, with the account that paid in ``account_id``.

    Payments of unknown accounts are left out.
    """
    return payment.withColumnRenamed("customer_id", "account_id").join(accounts, "account_id").select(*payment.columns, "account_id")


def account_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person: the surviving account, how many accounts it stands for, and their payments.

    Writes the table of surviving accounts and the rebooked payments.
    """
    out = work_dir(spark, "renter_accounts")
    surviving_accounts(tables.read_table(spark, tables_dir, "renter")).write.parquet(f"{out}/accounts")
    accounts = spark.read.parquet(f"{out}/accounts")
    rebooked_payments(tables.read_table(spark, tables_dir, "payment"), accounts).write.parquet(f"{out}/payments")
    booked = spark.read.parquet(f"{out}/payments").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    people = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(booked, "customer_id", "left").select(
        "customer_id", "accounts", F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("amount", F.lit(0)).cast("decimal(15,2)").alias("amount"),
    )


# Reference SQL (DuckDB dialect).
ACCOUNT_MERGE_SQL = r"""
WITH known AS (
  SELECT customer_id AS account_id, lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS first_name,
         lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS last_name,
         nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email
  FROM renter),
accounts AS (
  SELECT account_id, CASE WHEN email IS NULL THEN account_id
         ELSE min(account_id) OVER (PARTITION BY first_name, last_name, email) END AS customer_id
  FROM known),
spent AS (SELECT customer_id AS account_id, count(*) AS payments, sum(amount) AS amount FROM payment GROUP BY customer_id)
SELECT customer_id, count(*) AS accounts, CAST(coalesce(sum(payments), 0) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(15,2)) AS amount
FROM accounts LEFT JOIN spent USING (account_id) GROUP BY customer_id"""
