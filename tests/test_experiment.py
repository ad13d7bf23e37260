"""Experiment setup: a stratified 70/30 split, synthetic defaulters only in training,
training classes balanced, and training inputs standardised."""

from __future__ import annotations

from pyspark.sql import functions as F

from carteira.plans.experiment import experiment_setup, slot_names
from carteira.sources import tables


def test_slot_names_unique_ignoring_case():
    names = slot_names({"tipo": ["Aposentado", "aposentado", "Assalariado"]})
    assert len({n.lower() for n in names.values()}) == 3


def test_experiment_setup_invariants(spark, sf001):
    out = experiment_setup(spark, sf001)
    src = tables.credit_records(spark, sf001)
    counts = {(r["split"], r["synthetic"], r["mau"]): r["count"] for r in out.groupBy("split", "synthetic", "mau").count().collect()}
    real = sum(v for (s, syn, _), v in counts.items() if not syn)
    assert real == src.count()
    assert not any(syn for (s, syn, _) in counts if s == "test")
    train_goods = counts[("train", False, False)]
    train_bads = counts[("train", False, True)] + counts.get(("train", True, True), 0)
    assert train_goods == train_bads
    n_bad = src.where("mau").count()
    assert abs(counts[("train", False, True)] - round(0.7 * n_bad)) <= 1
    stats = out.where(F.col("split") == "train").agg(F.avg("renda").alias("m"), F.stddev_pop("renda").alias("s")).first()
    assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1.0) < 1e-9
