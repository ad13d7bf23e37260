"""Credit decisions against plain versions, on made-up scores and on the small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carteira.operators import cohorts, decisions
from carteira.plans import decisions as jobs
from carteira.plans import scorecard
from carteira.session import materialize
from carteira.sources import tables

SCORES = [0.01, 0.02, 0.02, 0.05]


def test_cutoff_is_the_smallest_that_reaches_its_target(spark):
    scored = spark.createDataFrame([(x,) for x in [*SCORES, None]], "score double")
    assert decisions.approval_cutoffs(scored, [10, 25, 26, 50, 75, 76, 90]) == {
        10: 0.01, 25: 0.01, 26: 0.02, 50: 0.02, 75: 0.02, 76: 0.05, 90: 0.05,
    }
    assert decisions.approval_cutoffs(scored.where("score IS NULL"), [50]) == {}


def test_later_rows_are_judged_by_earlier_cutoffs(spark):
    rows = [("old", x, x > 0.01) for x in SCORES] + [("new", 0.5, True), ("new", None, True)]
    scored = spark.createDataFrame(rows, "population string, score double, mau boolean")
    found = {r["population"]: tuple(r)[3:] for r in decisions.approvals(scored, {50: 0.02}, "population").collect()}
    assert found == {"old": (4, 3, 0.75, 2, 2 / 3), "new": (1, 0, 0.0, 0, None)}
    assert decisions.approvals(scored, {}, "population").count() == 0


def test_groups_are_compared_with_the_best_treated(spark):
    rows = [("a", 0.01, False), ("a", 0.9, False), ("a", 0.9, True), ("b", 0.068, True), ("c", 0.9, False), ("c", None, False)]
    scored = spark.createDataFrame(rows, "kind string, score double, mau boolean")
    found = decisions.group_treatment(scored, {"kind": F.col("kind"), "none": F.lit("x")}).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        ("kind", "a"): (3, 1, 1 / 3, 1 / 3, 2, 1, 0.5), ("kind", "b"): (1, 1, 1.0, 1.0, 0, 0, None),
        ("kind", "c"): (1, 0, 0.0, 0.0, 1, 1, 1.0), ("none", "x"): (5, 2, 0.4, 1.0, 3, 2, 2 / 3),
    }
    rejected = decisions.group_treatment(scored.where("kind = 'c'"), {"kind": F.col("kind")}).first()
    assert rejected["relative_share"] is None


def test_reasons_are_the_largest_positive_penalties(spark):
    rows = [(1, {"b": 0.5, "a": 0.5, "c": 0.7}), (2, {"a": -1.0, "b": 0.0, "c": 0.1}), (3, {"a": -1.0})]
    found = decisions.main_reasons(spark.createDataFrame(rows, "id int, penalties map<string,double>")).orderBy("id").collect()
    assert [tuple(r)[1:] for r in found] == [("c", 0.7, "a", 0.5), ("c", 0.1, None, None), (None, None, None, None)]


def test_penalties_add_up_to_the_distance_from_the_mean(spark, sf0001):
    """Their sum is 0 on average over the fitted rows and differs from the log-odds by a constant.

    Log-odds can't be read back from the smallest scores, which are cut off.
    """
    records = tables.credit_records(spark, sf0001)
    card, held = scorecard.fit_development(records)
    development = ~cohorts.is_out_of_time(held)
    scored = card.with_penalties(card.score(records).where("score IS NOT NULL"), records.where(development))
    rows = scored.select(development.alias("fitted"), "score", "penalties").collect()
    assert all(set(r["penalties"]) == set(card.spec.variables) for r in rows)
    sums = [sum(r["penalties"].values()) for r in rows]
    fitted = [s for s, r in zip(sums, rows, strict=True) if r["fitted"]]
    assert len(fitted) > 500 and abs(math.fsum(fitted) / len(fitted)) < 1e-8
    offsets = [s - math.log(r["score"] / (1 - r["score"])) for s, r in zip(sums, rows, strict=True) if r["score"] > 1e-6]
    assert max(offsets) - min(offsets) < 1e-8


@pytest.mark.parametrize("count", [0, 3, 5, 9])
def test_exactly_the_lowest_are_approved(spark, count):
    risks = [0.5, 0.1, 0.3, 0.3, 0.3, 0.3, 0.9]
    marked = decisions.lowest(spark.createDataFrame([(x,) for x in risks], "risk double"), "risk", count, "low").collect()
    assert sorted(r["risk"] for r in marked if r["low"]) == sorted(risks)[:count]


def test_both_models_approve_equally_many(spark, sf0001):
    found = {tuple(r)[:2]: r for r in jobs.scorecard_challenger(spark, sf0001).collect()}
    scored, _ = scorecard.scored_records(spark, sf0001)
    own = materialize(scored.where("population = 'out_of_time' AND score IS NOT NULL").select("mau", (F.col("score") <= 0.068).alias("yes")))
    for approves in (True, False):
        part = own.where(F.col("yes") == approves)
        cells = [r for (by_card, _), r in found.items() if by_card == approves]
        assert sum(r["rows"] for r in cells) == part.count() and sum(r["bads"] for r in cells) == part.where("mau").count()
    single = [found[key]["rows"] if key in found else 0 for key in [(True, False), (False, True)]]
    assert single[0] == single[1]
