"""Scorecard reports against the same figures computed with pandas from the scored rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from carteira.plans import scorecard
from carteira.session import materialize


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    """All records with their scores, as a stored table and in pandas."""
    table, held = scorecard.scored_records(spark, sf0001)
    table = materialize(table)
    return table, held, table.toPandas()


@pytest.fixture
def report(spark, sf0001, scored, monkeypatch):
    """Runs a report on the stored scores, without fitting again."""
    monkeypatch.setattr(scorecard, "scored_records", lambda *_: scored[:2])
    return lambda job: job(spark, sf0001).toPandas()


@pytest.fixture
def dev(scored):
    rows = scored[2]
    return rows[(rows["population"] == "development") & rows["score"].notna()]


def close(found, wanted):
    assert np.allclose(np.asarray(found, float), np.asarray(wanted, float), equal_nan=True)


def auc_and_ks(rows: pd.DataFrame) -> tuple[float, float]:
    bad, good = rows.loc[rows["mau"], "score"].to_numpy(), rows.loc[~rows["mau"], "score"].to_numpy()
    order = np.sort(good)
    below, upto = np.searchsorted(order, bad), np.searchsorted(order, bad, "right")
    cuts = np.unique(rows["score"])
    gap = np.searchsorted(np.sort(bad), cuts, "right") / len(bad) - np.searchsorted(order, cuts, "right") / len(good)
    return ((below + upto) / 2).sum() / len(bad) / len(good), np.abs(gap).max()


def test_fit_meets_the_likelihood_equations(dev):
    """At the maximum, residuals add up to zero, also when weighted by a numeric input."""
    residual = dev["mau"].astype(float) - dev["score"]
    assert len(dev) > 500
    assert abs(residual.sum()) < 1e-3
    assert abs((residual * dev["tempo_emprego"].fillna(0)).sum()) < 1e-1


def test_confusion_and_metrics(report, scored):
    rows = scored[2][scored[2]["score"].notna()]
    cells = report(scorecard.confusion_matrix).set_index(["population", "actual", "predicted"])["rows"]
    metrics = report(scorecard.classification_metrics).set_index("population")
    for name in ["development", "out_of_time", "all"]:
        part = rows if name == "all" else rows[rows["population"] == name]
        actual, predicted = part["mau"].to_numpy(bool), (part["score"] > 0.068).to_numpy()
        count = lambda a, p: int(((actual == a) & (predicted == p)).sum())
        for a in (True, False):
            for p in (True, False):
                assert cells[name, a, p] == count(a, p)
        tp, fp, fn = count(True, True), count(False, True), count(True, False)
        row = metrics.loc[name]
        close([row["accuracy"]], [(actual == predicted).mean()])
        close([row["precision"], row["recall"], row["f1"]], [tp / (tp + fp), tp / (tp + fn), 2 * tp / (2 * tp + fp + fn)])
        close([row["mcc"]], [np.corrcoef(actual, predicted)[0, 1]])
        chance = actual.mean() * predicted.mean() + (1 - actual.mean()) * (1 - predicted.mean())
        close([row["kappa"]], [((actual == predicted).mean() - chance) / (1 - chance)])


def test_discrimination(report, scored):
    rows = scored[2][scored[2]["score"].notna()]
    found = report(scorecard.evaluation_report).set_index("population")
    for name in found.index:
        part = rows if name == "all" else rows[rows["population"] == name]
        auc, ks = auc_and_ks(part)
        close(found.loc[name, ["n", "bads", "auc", "gini", "ks"]], [len(part), part["mau"].sum(), auc, 2 * auc - 1, ks])
    cohorts = report(scorecard.discrimination_by_cohort).set_index("data_ref")
    assert len(cohorts) == rows["data_ref"].nunique()
    for day, part in rows.groupby("data_ref"):
        if 0 < part["mau"].sum() < len(part):
            close(cohorts.loc[day, ["auc", "ks"]], auc_and_ks(part))
        assert cohorts.loc[day, "in_development"] == (part["population"].iloc[0] == "development")


def test_curves(report, dev):
    bads, goods = dev["mau"].sum(), (~dev["mau"]).sum()
    roc = report(scorecard.roc_curve).sort_values("threshold")
    cuts = np.unique(dev["score"])
    close(roc["threshold"], cuts)
    tp = np.array([(dev["mau"] & (dev["score"] >= c)).sum() for c in cuts])
    fp = np.array([(~dev["mau"] & (dev["score"] >= c)).sum() for c in cuts])
    close(roc[["tp", "fp", "tpr", "fpr"]], np.column_stack([tp, fp, tp / bads, fp / goods]))
    pr = report(scorecard.precision_recall_curve).sort_values("threshold")
    close(pr[["precision", "recall"]], np.column_stack([tp / (tp + fp), tp / bads]))


def test_gains(report, dev):
    found = report(scorecard.gains_table).sort_values("position")
    want = dev.sort_values(["score", "index", "data_ref", "mau"])
    assert found["position"].tolist() == list(range(len(dev)))
    assert found["index"].tolist() == want["index"].tolist()
    bads = want["mau"].cumsum().to_numpy()
    share = bads / bads[-1]
    close(
        found[["cum_bads", "tx_mau_acum", "pct_mau_acum", "red_mau_acum", "pct_aprovacao"]],
        np.column_stack([bads, bads / len(dev), share, 1 - share, np.arange(len(dev)) / len(dev)]),
    )


def test_age_band_cutoffs(report, dev):
    found = report(scorecard.age_band_cutoff_table).sort_values(["age_band", "freq_ac"])
    band = pd.qcut(dev["idade"], 5, labels=False) + 1
    want = dev.assign(age_band=band).sort_values(["age_band", "score", "index", "data_ref", "mau"])
    groups = want.groupby("age_band")
    place = groups.cumcount() + 1
    bads = want["mau"].astype(int).groupby(want["age_band"]).cumsum()
    size = groups["index"].transform("size")
    assert found["index"].tolist() == want["index"].tolist()
    close(
        found[["age_band", "maus_ac", "band_rows", "pct_aprovados", "tx_maus_pto_corte"]],
        np.column_stack([want["age_band"], bads, size, place / size, bads / place]),
    )


def test_calibration_and_characteristics(report, dev):
    found = report(scorecard.calibration_table).sort_values("bin")
    bins = dev.groupby(pd.qcut(dev["score"], 5, labels=False))
    close(found[["rows", "mean_score", "bads", "bad_rate"]], np.column_stack(
        [bins.size(), bins["score"].mean(), bins["mau"].sum(), bins["mau"].mean()]))
    profile = report(scorecard.characteristic_report)
    for name, values in {"idade": dev["idade"], "renda": dev["renda"], "tempo_emprego": dev["tempo_emprego"].fillna(0)}.items():
        bins = dev.groupby(pd.qcut(values, 5, labels=False, duplicates="drop"))
        part = profile[profile["variable"] == name].sort_values("bin")
        close(part[["rows", "mean_score", "bad_rate", "cum_rows", "cum_bads"]], np.column_stack(
            [bins.size(), bins["score"].mean(), bins["mau"].mean(), bins.size().cumsum(), bins["mau"].sum().cumsum()]))
