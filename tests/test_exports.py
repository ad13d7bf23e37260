"""Exports read back unchanged, replace earlier ones, and CSV purchases give the same segments."""

from __future__ import annotations

import datetime as dt
import math
import os

from carteira.plans import clustering

SCHEMA = "id long, segment string, amount double, note string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_propensity_interval_matches_the_rate(spark, sf0001):
    rows = clustering.cluster_purchase_propensity(spark, sf0001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert sum(r["sessions"] for r in rows) == clustering.clustering_input(spark, sf0001).count()
    assert [r["purchase_rate"] for r in rows] == sorted((r["purchases"] / r["sessions"] for r in rows), reverse=True)
    for r in rows:
        p, n = r["purchase_rate"], r["sessions"]
        if n > 30:  # t quantiles from 1.96 to 2.05
            half = math.sqrt(p * (1 - p) / n)
            assert 1.95 * half <= p - r["ci_lower"] <= 2.06 * half
            assert math.isclose(r["ci_upper"] - p, p - r["ci_lower"])
