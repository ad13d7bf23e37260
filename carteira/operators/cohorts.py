"""Cohort (monthly ``data_ref``) populations of the credit table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COHORT = "data_ref"


def latest_cohorts(df: DataFrame, n: int = 3, cohort: str = COHORT) -> list[dt.date]:
    """The ``n`` latest distinct cohorts (a bounded list, planned as a top-k over distinct values)."""
    rows = df.select(cohort).distinct().orderBy(F.col(cohort).desc()).limit(n).collect()
    return [r[0] for r in rows if r[0] is not None]


def is_out_of_time(held_out: list[dt.date], cohort: str = COHORT) -> Column:
    return F.col(cohort).isin(held_out) if held_out else F.lit(False)


def development(df: DataFrame, n_held_out: int = 3, cohort: str = COHORT) -> DataFrame:
    """Rows of all but the ``n_held_out`` latest cohorts (a literal filter the scan can prune on)."""
    held = latest_cohorts(df, n_held_out, cohort)
    return df.where(~is_out_of_time(held, cohort))


def population(held_out: list[dt.date], cohort: str = COHORT) -> Column:
    return F.when(is_out_of_time(held_out, cohort), F.lit("out_of_time")).otherwise(F.lit("development"))
