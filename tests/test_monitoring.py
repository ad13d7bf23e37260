"""Moves between risk bands and drift of the applicants, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from carteira.operators import drift
from carteira.plans import monitoring, scorecard

MONTHS = [dt.date(2015, m, 1) for m in range(1, 6)]


def test_moves_lead_to_the_next_scored_cohort(spark):
    rows = [
        (1, MONTHS[0], 0.05), (1, MONTHS[0], 0.15), (1, MONTHS[2], 0.25), (1, MONTHS[3], None), (1, MONTHS[4], 0.9),
        (2, MONTHS[0], 0.1), (2, MONTHS[1], 0.01), (2, MONTHS[2], 0.22), (3, MONTHS[2], 0.3), (None, MONTHS[0], 0.1), (None, MONTHS[1], 0.1),
    ]
    moves = drift.band_moves(spark.createDataFrame(rows, "index long, data_ref date, score double"), [0.05, 0.1, 0.2, 0.3])
    assert sorted(map(tuple, moves.select("data_ref", "band_from", "band_to", "customers", "share").collect())) == [
        (MONTHS[1], 1, 1, 1, 1.0), (MONTHS[2], 1, 3, 1, 1.0), (MONTHS[2], 2, 3, 1, 1.0), (MONTHS[4], 3, 3, 1, 1.0),
    ]


def test_band_shares_and_moves_add_up(spark, sf001):
    found = monitoring.score_band_migration(spark, sf001).collect()
    shares = defaultdict(float)
    for r in found:
        shares[r["data_ref"], r["band_from"]] += r["share"]
        assert 1 <= r["band_from"] <= 5 and 1 <= r["band_to"] <= 5
    assert all(math.isclose(s, 1) for s in shares.values())
    scored = scorecard.predictions(spark, sf001).where("score is not null")
    visits = scored.select("index", "data_ref").distinct().groupBy("index").count()
    assert sum(r["customers"] for r in found) == visits.agg(F.sum(F.col("count") - 1)).first()[0]


def test_stability_index_equals_its_formula(spark):
    nan = float("nan")
    rows = [(MONTHS[i % 4], kind, float(x)) for i, (kind, x) in enumerate(
        [("a", 1), ("b", 2), ("a", 3), (None, 4), ("a", 5), ("c", 6), ("a", 7), ("b", nan), ("a", 9), ("b", 90), ("a", -5), ("d", 12), ("a", 13)] * 3
    )]
    table = spark.createDataFrame(rows, "data_ref date, kind string, x double")
    in_reference = F.col("data_ref") < F.lit(MONTHS[2])
    levels = drift.reference_levels(table.where(in_reference), ["kind", "x"])
    found = {(r["data_ref"], r["variable"]): r for r in drift.population_stability(table, levels, in_reference).collect()}
    assert len(found) == 8
    marked = table.select("data_ref", levels["x"].alias("x"), "kind").collect()
    assert {r["x"] for r in marked} == {1, 2, 3, 4, 5, None}
    for variable in ("kind", "x"):
        expected = Counter(r[variable] for r in marked if r["data_ref"] < MONTHS[2])
        for month in MONTHS[:4]:
            own = Counter(r[variable] for r in marked if r["data_ref"] == month)
            shares = [(own[v] / own.total(), expected[v] / expected.total()) for v in own | expected]
            psi = sum((a - e) * math.log((a + 1e-5) / (e + 1e-5)) for a, e in shares)
            assert math.isclose(found[month, variable]["psi"], psi, abs_tol=1e-12)
            assert found[month, variable]["rows"] == own.total()


def test_equal_populations_are_stable(spark):
    table = spark.createDataFrame([(m, x) for m in MONTHS for x in "aab"], "data_ref date, kind string")
    found = drift.population_stability(table, {"kind": F.col("kind")}, F.col("data_ref") == F.lit(MONTHS[0])).collect()
    assert len(found) == 5 and all(r["psi"] == 0 for r in found)
    assert drift.population_stability(table, {"kind": F.col("kind")}, F.lit(False)).count() == 0


def test_intervals_leave_out_zero_for_significant_terms(spark, sf001):
    p_values = {r["term"]: r["p_value"] for r in scorecard.fit_report(spark, sf001).collect()}
    found = scorecard.coefficient_intervals(spark, sf001).collect()
    assert len(found) == len(p_values)
    for r in found:
        assert math.isclose((r["ci_lower"] + r["ci_upper"]) / 2, r["coefficient"], abs_tol=1e-12)
        assert (r["ci_lower"] > 0 or r["ci_upper"] < 0) == (p_values[r["term"]] < 0.05)
