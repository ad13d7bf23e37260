"""Reports over the film-rental database (actor, film_actor, film, renter, payment)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.sources.relational import RelationalSource

FILM_MEASURES = ["rental_duration", "rental_rate", "length", "replacement_cost"]
NAME = ["first_name", "last_name"]


def actor_film_means(source: RelationalSource, spark: SparkSession) -> DataFrame:
    """Mean film measures per actor name (namesakes pooled), actors without films included.

    Actor -> cast link -> film, both left joins; only the needed columns are read. The two
    dimension-sized sides are broadcast by adaptive execution when they are small.
    """
    actor = source.read(spark, "actor", ["actor_id", *NAME])
    link = source.read(spark, "film_actor", ["actor_id", "film_id"])
    film = source.read(spark, "film", ["film_id", *FILM_MEASURES])
    joined = actor.join(link, "actor_id", "left").join(film, "film_id", "left")
    return joined.groupBy(*NAME).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in FILM_MEASURES])


def renter_spend_top_bottom(source: RelationalSource, spark: SparkSession, k: int = 10) -> DataFrame:
    """The ``k`` renter groups (name and e-mail) that spent most and least.

    Payments are summed per renter before the join (partial aggregation), so the join sees
    one row per renter; renters without payments count as 0.00.
    """
    renter = source.read(spark, "renter", ["customer_id", *NAME, "email"]).where(F.col("email").isNotNull())
    spend = source.read(spark, "payment", ["customer_id", "amount"]).groupBy("customer_id").agg(F.sum("amount").alias("spent"))
    groups = (
        renter.join(spend, "customer_id", "left")
        .groupBy(*NAME, "email")
        .agg(F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(15,2)").alias("amount"))
    )
    ties = [F.col(c).asc() for c in [*NAME, "email"]]
    top_order = [F.col("amount").desc(), *ties]
    bottom_order = [F.col("amount").asc(), *ties]
    top = groups.orderBy(*top_order).limit(k).withColumns(
        {"list": F.lit("top"), "position": F.row_number().over(Window.orderBy(*top_order)).cast("int")}
    )
    bottom = groups.orderBy(*bottom_order).limit(k).withColumns(
        {"list": F.lit("bottom"), "position": F.row_number().over(Window.orderBy(*bottom_order)).cast("int")}
    )
    cols = ["list", "position", *NAME, "email", "amount"]
    return top.select(*cols).unionByName(bottom.select(*cols))


def actor_film_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_film_means(RelationalSource.parquet_folder(tables_dir), spark)


def renter_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renter_spend_top_bottom(RelationalSource.parquet_folder(tables_dir), spark)


# Reference SQL (DuckDB dialect) for the reports above.
ACTOR_FILM_MEANS_SQL = """
SELECT a.first_name, a.last_name,
       avg(CAST(f.rental_duration AS DOUBLE)) AS rental_duration, avg(CAST(f.rental_rate AS DOUBLE)) AS rental_rate,
       avg(CAST(f.length AS DOUBLE)) AS length, avg(CAST(f.replacement_cost AS DOUBLE)) AS replacement_cost
FROM actor a LEFT JOIN film_actor fa ON a.actor_id = fa.actor_id LEFT JOIN film f ON fa.film_id = f.film_id
GROUP BY a.first_name, a.last_name"""

RENTER_SPEND_SQL = """
WITH g AS (
  SELECT r.first_name, r.last_name, r.email, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(15,2)) AS amount
  FROM renter r LEFT JOIN payment p ON r.customer_id = p.customer_id
  WHERE r.email IS NOT NULL GROUP BY r.first_name, r.last_name, r.email),
t AS (SELECT 'top' AS list, CAST(row_number() OVER (ORDER BY amount DESC, first_name COLLATE "C", last_name COLLATE "C", email COLLATE "C") AS INTEGER) AS position, * FROM g),
b AS (SELECT 'bottom' AS list, CAST(row_number() OVER (ORDER BY amount ASC, first_name COLLATE "C", last_name COLLATE "C", email COLLATE "C") AS INTEGER) AS position, * FROM g)
SELECT list, position, first_name, last_name, email, amount FROM t WHERE position <= 10
UNION ALL
SELECT list, position, first_name, last_name, email, amount FROM b WHERE position <= 10"""
