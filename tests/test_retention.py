"""Retention of customers and the prediction of who buys again, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from carteira.operators import retention
from carteira.plans import retention as jobs
from carteira.plans.purchases import validate
from carteira.sources.schemas import PURCHASES

NAN = float("nan")


def purchase_lines(spark, rows):
    seen = dt.datetime(2022, 1, 1)
    return validate(spark.createDataFrame([(c, code, day, value, seen) for c, code, day, value in rows], PURCHASES))[0]


def test_retention_counts_quiet_months_refunds_and_copies(spark):
    november, january, march = dt.datetime(2020, 11, 30, 23), dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 5)
    rows = [
        (1, "a", november, 10.0), (1, "a", november, 10.0), (1, "b", january, -4.0), (2, "c", november, None), (2, "d", january, NAN),
        (3, "e", january, 7.0), (1, "f", march, 1.0), (None, "g", march, 5.0), (4, "h", None, 5.0),
    ]
    found = {(r["cohort"], r["month_no"]): tuple(r)[2:] for r in retention.cohort_retention(purchase_lines(spark, rows)).collect()}
    first, second = dt.date(2020, 11, 1), dt.date(2021, 1, 1)
    assert found == {
        (first, 0): (2, 2, 1.0, 10.0, 5.0), (first, 1): (2, 0, 0.0, 0.0, 5.0), (first, 2): (2, 2, 1.0, -4.0, 3.0),
        (first, 3): (2, 0, 0.0, 0.0, 3.0), (first, 4): (2, 1, 0.5, 1.0, 3.5),
        (second, 0): (1, 1, 1.0, 7.0, 7.0), (second, 1): (1, 0, 0.0, 0.0, 7.0), (second, 2): (1, 0, 0.0, 0.0, 7.0),
    }


def test_no_purchases_give_no_cohorts(spark):
    assert retention.cohort_retention(purchase_lines(spark, [])).collect() == []


def test_habits_ignore_later_purchases(spark):
    early = [(c, str(i), dt.datetime(2021, 1 + i, 1 + c), 5.0 * i) for c in range(4) for i in range(1 + c)]
    later = [(c, "later", dt.datetime(2021, 7, 1), 9.0) for c in range(2, 6)]
    as_of = dt.datetime(2021, 7, 1)
    alone = retention.customer_habits(purchase_lines(spark, early), as_of).orderBy("ID_cliente").collect()
    together = retention.customer_habits(purchase_lines(spark, early + later), as_of).orderBy("ID_cliente").collect()
    assert alone == together and len(alone) == 4
    assert all(math.isfinite(v) for r in alone for v in r)


def test_returning_customers_get_higher_probabilities(spark, sf001):
    rows = jobs.repurchase_prediction(spark, sf001).collect()
    assert len({r["ID_cliente"] for r in rows}) == len(rows)
    back = [r["probability"] for r in rows if r["returned"]]
    gone = [r["probability"] for r in rows if not r["returned"]]
    ordered = sum((a > b) + 0.5 * (a == b) for a in back for b in gone) / (len(back) * len(gone))
    assert ordered >= 0.75 and all(0 <= p <= 1 for p in back + gone)
