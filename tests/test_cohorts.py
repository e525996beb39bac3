"""Comparisons of members against plain NumPy versions."""

import numpy as np
import pytest

from carelift.operators import cohorts as K
from carelift.operators.sampled_fits import Inputs
from carelift.plans import modeling as M

INPUTS = Inputs(("a", "still"), (("plan", "NA"), ("plan", "gold")))


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(3)
    n = 400
    return {"a": rng.normal(5, 2, n), "gold": rng.random(n) < 0.3, "t": rng.integers(0, 2, n), "y": rng.integers(0, 2, n), "e": rng.uniform(0.2, 0.8, n), "score": rng.normal(size=n).round(1)}


@pytest.fixture(scope="module")
def members(spark, data):
    rows = [(i, float(a), 4.0, "gold" if g else "NA", int(t), int(y), float(e), float(s)) for i, (a, g, t, y, e, s) in enumerate(zip(*data.values()))]
    return spark.createDataFrame(rows, "member_id long, a double, still double, plan string, t int, y int, e double, score double")


def arms(data, rows, weigh=True):
    w1 = (data["t"] / data["e"])[rows]
    w0 = ((1 - data["t"]) / (1 - data["e"]))[rows]
    return w0, w1


def test_drift_and_balance(members, data):
    moved = {r.feature: r for r in K.feature_drift(members, members.where("a > 5"), INPUTS).collect()}
    a = data["a"]
    assert moved["a"].shift == pytest.approx((a[a > 5].mean() - a.mean()) / a.std())
    assert moved["still"].shift is None and moved["plan=gold"].mean_scoring == pytest.approx(data["gold"][a > 5].mean())
    assert moved["plan=gold"].mean_train + moved["plan=NA"].mean_train == pytest.approx(1)

    found = {r.feature: r for r in K.feature_balance(members, INPUTS, "t", "e").collect()}
    w0, w1 = arms(data, slice(None))
    for name, x in (("a", a), ("plan=gold", data["gold"])):
        assert found[name].diff_raw == pytest.approx((x[data["t"] == 1].mean() - x[data["t"] == 0].mean()) / x.std())
        assert found[name].diff_weighted == pytest.approx((np.average(x, weights=w1) - np.average(x, weights=w0)) / x.std())
    assert found["still"].diff_raw is None and found["still"].diff_weighted is None
    assert all(r.diff_raw is None for r in K.feature_balance(members.where("t = 1"), INPUTS, "t", "e").collect())


def test_missing_shares(spark):
    left = spark.createDataFrame([(1.0, None, "x"), (None, None, "x"), (2.0, 1.0, "x"), (3.0, 1.0, "x")], "a double, b double, c string")
    right = spark.createDataFrame([], "a double, b double, c string")
    assert sorted(map(tuple, K.missing_shares(left, right, ["a", "b", "c"]).collect())) == [("a", 1, 0.25, 0, None), ("b", 2, 0.5, 0, None)]


def test_segments_and_their_errors(members, data):
    got = {(r.segment, r.value): r for r in K.segment_uplift(members, {"plan": members.plan}).collect()}
    assert set(got) == {("plan", "gold"), ("plan", "NA"), ("all", "all")}
    for key, rows in ((("plan", "gold"), data["gold"]), (("all", "all"), data["gold"] >= 0)):
        (w0, w1), y = arms(data, rows), data["y"][rows]
        m0, m1 = np.average(y, weights=w0), np.average(y, weights=w1)
        error = np.sqrt(sum(((w * (y - m)) ** 2).sum() / w.sum() ** 2 for w, m in ((w0, m0), (w1, m1))))
        assert (got[key].n, got[key].n_contacted) == (rows.sum(), data["t"][rows].sum())
        assert (got[key].uplift, got[key].std_error) == (pytest.approx(m0 - m1), pytest.approx(error))


def test_calibration_bands(spark, members, data):
    rows = members.selectExpr("'m' AS model", "member_id", "t", "y", "e AS e_hat", "0.6 AS p0", "0.6 - score AS p1", "score AS tau").where("member_id < 397")
    got = sorted(K.uplift_calibration(rows).collect(), key=lambda r: r.band)
    order = sorted(range(397), key=lambda i: (-data["score"][i], i))
    assert [r.band for r in got] == list(range(1, 11))
    for r in got:
        own = np.array([m for at, m in enumerate(order) if 10 * at // 397 + 1 == r.band])
        assert r.n == len(own) and r.uplift_predicted == pytest.approx(data["score"][own].mean()) and r.churn_rate == pytest.approx(data["y"][own].mean())
        assert r.risk_predicted == pytest.approx(np.where(data["t"][own] == 1, 0.6 - data["score"][own], 0.6).mean())
        assert r.n1_eff == pytest.approx(arms(data, own)[1].sum())


def test_scores_against_later_outcomes(members, data):
    got = {r.k_pct: r for r in M.validate_scores(members).collect()}
    order = sorted(range(400), key=lambda i: (-data["score"][i], i))
    w0, w1 = arms(data, order[:120])
    y = data["y"][order[:120]]
    uplift = np.average(y, weights=w0) - np.average(y, weights=w1)
    assert list(got) == [10, 20, 30, 40, 50, 100] and got[30].n == 120 and got[30].saved == pytest.approx(120 * uplift)
    assert got[100].saved == pytest.approx(got[100].saved_random) and got[30].saved_random == pytest.approx(0.3 * got[100].saved)
    assert M.validate_scores(members.limit(0)).count() == 0
