"""Sampled model fits: planted drivers, best rounds, shuffled features and gradients."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelift import config as C
from carelift.operators import sampled_fits as S
from carelift.operators.importance import Classifier, permutation_importance


def auc(y, p):
    """Share of (1, 0) pairs in the right order, ties counting half."""
    ones, zeros = p[y == 1][:, None], p[y == 0]
    return ((ones > zeros) + (ones == zeros) / 2).mean()


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 12))
    return x, (rng.random(900) < 1 / (1 + np.exp(-2 * x[:, 4]))).astype(float)


def test_trees_keep_the_best_round_and_find_the_driver(spark, data):
    x, y = data
    model = S.fit_trees(x[:600], y[:600], C.CLASSIFIER_BOOST, 1, x[600:], y[600:])
    valid = [v for _, v in model.losses]
    assert 1 < len(model.leaves) == valid.index(min(valid)) + 1 and len(valid) == len(model.leaves) + 200
    assert S.log_loss(y[600:], model.predict(x[600:])) == pytest.approx(min(valid))
    assert model.gain.argmax() == 4 and auc(y[600:], model.predict(x[600:])) > 0.75


def test_importance_shuffles_every_row_as_a_plain_version_does(spark):
    rng = np.random.default_rng(5)
    x, plan = rng.normal(size=(400, 3)).round(2), rng.choice(["basic", "gold", "NA"], 400)
    x[:, 2] = 7.0
    y = (rng.random(400) < 1 / (1 + np.exp(-2 * x[:, 0] - 2 * (plan == "gold")))).astype(int)
    rows = spark.createDataFrame([(i, int(t), *map(float, v), str(p)) for i, (t, v, p) in enumerate(zip(y, x, plan))], "member_id long, churn int, a double, b double, still double, plan string")
    inputs = S.read_inputs(rows, ("a", "b", "still"), ("plan",))
    full = np.array([r.x for r in rows.orderBy("member_id").select(inputs.vector().alias("x")).collect()])
    # The model knows only some of the rows that it is measured on.
    model = S.fit_trees(full[:150], y[:150].astype(float), C.BoostSettings(n_trees=60, depth=3), 1)
    got = {r.feature: (r.perm_mean, r.perm_std) for r in permutation_importance(Classifier("churn", "churn", model, inputs), rows, 3, 11).collect()}

    want = {name: [] for name in ("a", "b", "still", "plan")}
    for repeat in (1, 2, 3):
        order = np.array([r.member_id for r in rows.orderBy(F.xxhash64(F.lit(11), F.lit(repeat), "member_id")).collect()])
        donor = np.empty(400, int)
        donor[order] = np.roll(order, 1)
        for name, falls in want.items():
            swapped, places = full.copy(), inputs.places([name])
            swapped[:, places] = full[np.ix_(donor, places)]
            falls.append(auc(y, model.predict(full).round(12)) - auc(y, model.predict(swapped).round(12)))
    assert got["still"] == (0, 0) and got["a"][0] > 0.05
    for name, falls in want.items():
        assert got[name] == (pytest.approx(np.mean(falls), abs=1e-9), pytest.approx(np.std(falls), abs=1e-9))


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    w = [rng.normal(size=s) for s in ((3, 4), 4, (4, 4), 4, (4, 2), 2)]
    x, y, arm, weight = rng.normal(size=(7, 3)), rng.integers(0, 2, 7), rng.integers(0, 2, 7), rng.random(7) + 1

    def loss():
        z = S._forward(w, x, None)[-1][np.arange(7), arm]
        return (weight * np.logaddexp(0, np.where(y == 1, -z, z))).mean()

    for v, slope in zip(w, S.head_gradients(w, x, y, arm, weight)):
        for at in np.ndindex(v.shape):
            v[at] += 1e-6
            up = loss()
            v[at] -= 2e-6
            assert slope[at] == pytest.approx((up - loss()) / 2e-6, abs=1e-6)
            v[at] += 1e-6


def test_trees_do_not_depend_on_the_order_of_members():
    """Slopes are summed exactly, mostly-zero inputs by what isn't zero."""
    rng = np.random.default_rng(8)
    x = np.column_stack((rng.normal(size=(900, 2)), rng.poisson(0.1, (900, 6)))).astype(float)
    y, order = (rng.random(900) < 1 / (1 + np.exp(-x[:, 0] - x[:, 4]))).astype(float), rng.permutation(900)
    settings = C.BoostSettings(n_trees=30, subsample=1.0, feature_subset=1.0)
    one, other = S.fit_trees(x, y, settings, 1), S.fit_trees(x[order], y[order], settings, 1)
    assert np.array_equal(one.limits, other.limits) and np.array_equal(one.leaves, other.leaves)
