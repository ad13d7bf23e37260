"""Merging rental accounts. All names and addresses are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from carteira.plans import renters


def test_accounts_of_one_person_meet_in_the_smallest(spark):
    rows = [
        (12, "ANA", "Sá", "A.B@x.test"), (7, " Ana\t", "SÁ", "a.b@x.test "), (9, "Ana", "Sa", "a.b@x.test"), (3, "Ana", "Sá", None),
        (4, "Ana", "Sá", "  "), (5, "Ana", "Sá", None), (6, None, "Sá", "c@x.test"), (8, None, "sá", "C@x.test"),
    ]
    accounts = renters.surviving_accounts(spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string"))
    assert dict(map(tuple, accounts.collect())) == {12: 7, 7: 7, 9: 9, 3: 3, 4: 4, 5: 5, 6: 6, 8: 6}
    payments = spark.createDataFrame([(1, 12, Decimal("2.50")), (2, 7, Decimal("1.00")), (3, 99, Decimal("5.00"))],
                                     "payment_id long, customer_id long, amount decimal(5,2)")
    booked = renters.rebooked_payments(payments, accounts)
    assert booked.columns == ["payment_id", "customer_id", "amount", "account_id"]
    assert sorted((r["payment_id"], r["customer_id"], r["account_id"]) for r in booked.collect()) == [(1, 7, 12), (2, 7, 7)]


def test_no_account_or_payment_is_lost(spark, sf001):
    from pyspark.sql import functions as F

    found = renters.account_merge(spark, sf001).agg(F.sum("accounts"), F.sum("payments"), F.sum("amount")).first()
    renter, payment = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("renter", "payment"))
    known = payment.join(renter.select("customer_id"), "customer_id").agg(F.count("*"), F.sum("amount")).first()
    assert tuple(found) == (renter.count(), *known)
