"""Profiling jobs over web-shop sessions (``shopping_sessions.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import profile
from carteira.sources import tables

NAVIGATION = [
    "Administrative", "Administrative_Duration", "Informational",
    "Informational_Duration", "ProductRelated", "ProductRelated_Duration",
]
PAGE_METRICS = ["BounceRates", "ExitRates", "PageValues", "SpecialDay"]
CODES = ["OperatingSystems", "Browser", "Region", "TrafficType"]
TEXT = ["Month", "VisitorType"]
MONTH_ORDER = ["Jan", "Feb", "Mar", "Apr", "May", "June", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per session column and in total."""
    return profile.null_counts(tables.shopping_sessions(spark, tables_dir))


def describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric session column."""
    df = tables.shopping_sessions(spark, tables_dir)
    return profile.describe(df, NAVIGATION + PAGE_METRICS + CODES)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of every session column."""
    return profile.distinct_counts(tables.shopping_sessions(spark, tables_dir))


def month_visitor_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per month and visitor type, split by whether the session bought."""
    df = tables.shopping_sessions(spark, tables_dir)
    return df.groupBy("Month", "VisitorType").agg(
        F.count_if(~F.col("Revenue")).alias("no_purchase"),
        F.count_if(F.col("Revenue")).alias("purchase"),
    )


def _level_order(column: str, value: str):
    if column == "Month" and value in MONTH_ORDER:
        return (0, MONTH_ORDER.index(value), value)
    return (1, 0, value)


def dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 column per level of the text columns (months in calendar order)."""
    df = tables.shopping_sessions(spark, tables_dir)
    return profile.dummy_columns(df, ["session_id"], TEXT, sort_key=_level_order)


def zscore_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six navigation measures standardized with the population deviation."""
    df = tables.shopping_sessions(spark, tables_dir)
    return profile.zscores(df, ["session_id"], NAVIGATION)


# Reference SQL (DuckDB dialect) for the jobs above, over a ``shopping_sessions`` view.
_ALL = ["session_id", *NAVIGATION, *PAGE_METRICS, "Month", *CODES, "VisitorType", "Weekend", "Revenue"]
_DOUBLES = {"Administrative_Duration", "Informational_Duration", "ProductRelated_Duration", *PAGE_METRICS}


def _valid(c: str) -> str:
    """NaN read as missing; the text round trip keeps DuckDB from folding the test away."""
    return f"(CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END)" if c in _DOUBLES else c


NULL_COUNTS_SQL = "WITH n AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_valid(c)} IS NULL) AS n_null FROM shopping_sessions" for c in _ALL
) + ") SELECT * FROM n UNION ALL SELECT 'total', CAST(sum(n_null) AS BIGINT) FROM n"

DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({_valid(c)}) AS count, avg({_valid(c)}) AS mean,
       CASE WHEN count({_valid(c)}) >= 2 THEN stddev_samp({_valid(c)}) END AS std, CAST(min({_valid(c)}) AS DOUBLE) AS min,
       quantile_cont({_valid(c)}, 0.25) AS q25, quantile_cont({_valid(c)}, 0.5) AS q50, quantile_cont({_valid(c)}, 0.75) AS q75,
       CAST(max({_valid(c)}) AS DOUBLE) AS max FROM shopping_sessions"""
    for c in NAVIGATION + PAGE_METRICS + CODES
)

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM shopping_sessions" for c in _ALL
)

MONTH_VISITOR_PIVOT_SQL = """
SELECT Month, VisitorType, count(*) FILTER (WHERE NOT Revenue) AS no_purchase, count(*) FILTER (WHERE Revenue) AS purchase
FROM shopping_sessions GROUP BY Month, VisitorType"""

ZSCORE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NAVIGATION
) + " FROM shopping_sessions) SELECT session_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}" for c in NAVIGATION
) + " FROM shopping_sessions, s"
