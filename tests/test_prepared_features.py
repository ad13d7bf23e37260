"""Feature preparation, profiles and projections against the same figures computed with pandas and numpy."""

from __future__ import annotations

import itertools
import os
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from carteira.functions.stats import t_quantile_value
from carteira.plans import clustering, credit_features, credit_profile, scorecard, sessions

NUMERIC = ["qtd_filhos", "idade", "tempo_emprego", "qt_pessoas_residencia", "renda"]
TEXT = ["sexo", "posse_de_veiculo", "posse_de_imovel", "tipo_renda", "educacao", "estado_civil", "tipo_residencia"]
ROW = ["index", "data_ref"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    """The clean tables, and a copy with nulls, repeated rows and repeated keys."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def credit(folder):
    return pd.read_parquet(f"{folder}/credit_records.parquet")


@pytest.fixture(scope="module")
def development(credit):
    return credit[~credit["data_ref"].isin(sorted(credit["data_ref"].unique())[-3:])]


@pytest.fixture(scope="module")
def shop(folder):
    return pd.read_parquet(f"{folder}/shopping_sessions.parquet")


def in_order(table: pd.DataFrame, keys=("index", "data_ref")) -> pd.DataFrame:
    """Rows by key, then by the other columns, as keys may repeat."""
    return table.sort_values([*keys, *[c for c in table.columns if c not in keys]]).reset_index(drop=True)


def test_pairwise_density_counts_every_complete_pair(spark, folder, credit):
    found = {tuple(r)[:5]: r["rows"] for r in credit_profile.pairwise_density(spark, folder).collect()}
    bins = {}
    for c in NUMERIC:
        v = credit[c].astype(float)
        bins[c] = np.minimum(10, 1 + np.floor(10 * (v - v.min()) / (v.max() - v.min())))
    wanted = {}
    for a, b in itertools.combinations(NUMERIC, 2):
        for (bad, x, y), n in pd.DataFrame({"bad": credit["mau"], "x": bins[a], "y": bins[b]}).dropna().value_counts().items():
            wanted[a, b, bad, int(x), int(y)] = n
    assert found == wanted


def test_evidence_intervals_follow_student_t(spark, folder, credit):
    def logit(p):
        return np.log(p / (1 - p)) if 0 < p < 1 else None

    overall = logit(credit["mau"].mean())
    found = {(r["variable"], r["level"]): r for r in credit_profile.woe_table(spark, folder).collect()}
    assert set(found) == {(c, v) for c in TEXT for v in credit[c].dropna().unique()}
    for (variable, level), r in found.items():
        bad = credit.loc[credit[variable] == level, "mau"]
        p = bad.mean()
        assert (r["n"], r["bads"]) == (len(bad), bad.sum()) and r["bad_rate"] == pytest.approx(p)
        if len(bad) == 1:
            assert r["upper"] is None and r["lower"] is None
            continue
        half = t_quantile_value(0.975, len(bad) - 1) * np.sqrt(p * (1 - p) / len(bad))
        for name, bound in [("", p), ("_upper", p + half), ("_lower", p - half)]:
            if logit(bound) is None:
                assert r[f"logit{name}"] is None and r[f"woe{name}"] is None
            else:
                assert r[f"logit{name}"] == pytest.approx(logit(bound), rel=1e-4, abs=1e-6)
                assert r[f"woe{name}"] == pytest.approx(logit(bound) - overall, rel=1e-4, abs=1e-6)


def test_dummies_mark_one_level_of_each_column(spark, folder, shop):
    found = in_order(sessions.dummies(spark, folder).toPandas(), ["session_id"])
    wanted = pd.get_dummies(shop[["session_id", "Month", "VisitorType"]], columns=["Month", "VisitorType"], dtype="int32")
    assert set(found.columns) == set(wanted.columns)
    pd.testing.assert_frame_equal(found, in_order(wanted[found.columns], ["session_id"]), check_dtype=False)


def test_one_hot_slots_follow_development_levels(spark, folder, credit, development):
    slots = [(c, v) for c in TEXT for v in sorted(development[c].dropna().unique())]
    later = credit.drop(development.index)
    wanted = sorted((i, d, [int(r[c] == v) for c, v in slots]) for i, d, r in zip(later["index"], later["data_ref"], later.to_dict("records"), strict=True))
    assert sorted(map(tuple, credit_features.one_hot_encode(spark, folder).collect())) == wanted


def test_normal_scores_interpolate_the_development_quantiles(spark, folder, credit, development):
    columns = ["idade", "tempo_emprego", "renda"]
    wanted = credit[ROW].copy()
    for c in columns:
        grid = np.quantile(development[c].dropna().astype(float), np.arange(1000) / 999)
        values, first, count = np.unique(grid, return_index=True, return_counts=True)
        x = credit[c].astype(float).to_numpy()
        at = np.clip(np.searchsorted(values, x, "right") - 1, 0, len(values) - 1)
        after = np.clip(at + 1, 0, len(values) - 1)
        last = first[at] + count[at] - 1
        with np.errstate(invalid="ignore", divide="ignore"):
            between = last + (x - values[at]) / (values[after] - values[at])
        level = np.where(x == values[at], (first[at] + last) / 2, np.where(x < values[0], 0, np.where(x > values[-1], 999, between)))
        clipped = np.clip(level / 999, 1e-7, 1 - 1e-7)
        wanted[f"q_{c}"] = [None if np.isnan(v) else NormalDist().inv_cdf(p) for v, p in zip(x, clipped, strict=True)]
    found = credit_features.quantile_normal_transform(spark, folder).toPandas()
    pd.testing.assert_frame_equal(in_order(found), in_order(wanted), check_dtype=False, rtol=1e-6, atol=1e-6)


def test_collinear_pairs_lose_the_weaker_column(spark, folder, development):
    rows = development[[*NUMERIC, "mau"]].astype(float).fillna({"tempo_emprego": 0}).dropna(subset=["renda"])
    corr = rows.corr()
    gone = {
        b if abs(corr.at[a, "mau"]) >= abs(corr.at[b, "mau"]) else a
        for a, b in itertools.combinations(NUMERIC, 2) if abs(corr.at[a, b]) > 0.95
    }
    for r in credit_features.drop_collinear(spark, folder).collect():
        others = corr.loc[r["variable"], [c for c in NUMERIC if c != r["variable"]]].abs()
        assert r["kept"] == (r["variable"] not in gone)
        assert (r["max_abs_corr"], r["target_corr"]) == pytest.approx((others.max(), corr.at[r["variable"], "mau"]))


def test_projection_equals_the_singular_vectors(spark, folder, shop):
    measures = [c for c in shop.columns if c.startswith(("Administrative", "Informational", "ProductRelated"))]
    measures += ["BounceRates", "ExitRates", "PageValues", "SpecialDay"]
    complete = shop.dropna(subset=measures)
    x = complete[measures].astype(float).to_numpy()
    centred = x - x.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:5]
    axes *= np.sign(axes[np.arange(5), np.abs(axes).argmax(axis=1)])[:, None]
    wanted = pd.DataFrame(centred @ axes.T, columns=[f"pc{i}" for i in range(1, 6)])
    wanted.insert(0, "session_id", complete["session_id"].to_numpy())
    found = clustering.pca_project(spark, folder).toPandas()
    pd.testing.assert_frame_equal(in_order(found, ["session_id"]), in_order(wanted, ["session_id"]), check_dtype=False, rtol=1e-5, atol=1e-5)


def test_larger_scorecards_fit_at_least_as_well(spark, folder, development):
    """Each smaller scorecard is a special case of the next, so its likelihood can't be higher."""
    found = {r["model"]: r for r in scorecard.nested_comparison(spark, folder).collect()}
    fits = [found[name]["log_likelihood"] for name in ("full", "medium", "small")]
    assert fits == sorted(fits, reverse=True)
    income = development["renda"].notna()
    for r in found.values():
        assert r["rows"] == income.sum() and r["deviance"] == pytest.approx(-2 * r["log_likelihood"])
        assert r["aic"] == pytest.approx(r["deviance"] + 2 * r["parameters"])
    rate = development.loc[income, "mau"].mean()
    assert fits[-1] > income.sum() * (rate * np.log(rate) + (1 - rate) * np.log(1 - rate))
