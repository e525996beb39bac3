"""Logistic models over all members against an exact solution."""

import numpy as np
import pytest

from carelift import config as C
from carelift.operators import learners as L
from carelift.operators.logistic import Task, fit_logistics, scalings
from carelift.operators.sampled_fits import Scaling, read_inputs
from carelift.sources.results import Results


def exact(x, y, settings):
    """The optimum by Newton's method; the last weight is the offset, which has no penalty."""
    z, weight = np.column_stack((x, np.ones(len(x)))), np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    ridge, b = np.append(np.ones(x.shape[1]), 0), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ b))
        b -= np.linalg.solve(settings.C * (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(ridge), settings.C * z.T @ (weight * (p - y)) + ridge * b)
    return b


@pytest.fixture(scope="module")
def members():
    rng = np.random.default_rng(1)
    n = 500
    plan, arm = rng.choice(["basic", "gold", "NA"], n, p=[0.6, 0.1, 0.3]), (rng.random(n) < 0.25).astype(int)
    # The arms differ in their numbers, so scaling by arm would give other models.
    x = np.column_stack((rng.normal(100, 30, n) + 40 * arm, rng.integers(0, 2, n)))
    churn = (rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 100) / 30 - (plan == "gold") + arm))).astype(int)
    return x, plan, arm, churn


def test_both_arms_match_the_exact_solution(spark, members):
    x, plan, arm, churn = members
    rows = spark.createDataFrame([(i, int(c), int(a), float(v[0]), float(v[1]), str(p)) for i, (c, a, v, p) in enumerate(zip(churn, arm, x, plan))],
                                 "member_id long, churn int, outreach int, visits double, flag double, plan_type string")
    frame = L.ModelFrame(rows, ("visits", "flag"), ("plan_type",))
    models = L.fit_arms(frame, L.LearnerSpec("A_logreg_tlearner"))
    got = {r.member_id: (r.p0, r.p1) for r in models.predict(rows).collect()}
    stored = [r for r in models.coefficients(spark).collect() if r.arm == 1]
    assert [r.input for r in stored] == ["visits", "flag", "plan_type=NA", "plan_type=basic", "plan_type=gold", "offset"]
    full = np.column_stack(((x - x.mean(axis=0)) / x.std(axis=0), *[plan == v for v in ("NA", "basic", "gold")]))
    for a in (0, 1):
        b = exact(full[arm == a], churn[arm == a], C.OUTCOME_LOGISTIC)
        want = 1 / (1 + np.exp(-full @ b[:-1] - b[-1]))
        assert max(abs(got[i][a] - want[i]) for i in got) < 1e-4
    assert [r.weight for r in stored] == pytest.approx(b, abs=1e-3)


def test_scaling_leaves_out_the_held_fold(spark):
    rows = spark.createDataFrame([(i, i % 3, float(i * i), 5.0, "x") for i in range(30)], "member_id long, fold int, a double, still double, plan string")
    inputs = read_inputs(rows, ("a", "still"), ("plan",))
    found = scalings(rows.select("fold", inputs.vector().alias("x")), inputs, "fold")
    for held, s in found.items():
        a = np.array([i * i for i in range(30) if i % 3 != held])
        assert s.mean == pytest.approx([a.mean(), 5, 0]) and s.scale == pytest.approx([a.std(), 1, 1])


def test_results_are_stored_until_the_data_change(spark, tmp_path):
    def make():
        made.append(1)
        return spark.range(3)

    made, path = [], str(tmp_path)
    spark.range(5).write.parquet(f"{path}/t.parquet")
    for _ in range(2):
        assert Results(spark, path, ["t"]).get(make, "numbers", 1).count() == 3
    assert len(made) == 1 and Results(spark, path, ["t"]).has("numbers", 1) and not Results(spark, path, ["t"]).has("numbers", 2)
    spark.range(6).write.mode("overwrite").parquet(f"{path}/t.parquet")
    Results(spark, path, ["t"]).get(make, "numbers", 1)
    assert len(made) == 2


def test_many_models_read_the_members_as_often_as_one(spark):
    rng = np.random.default_rng(9)
    rows = [(int(a), int(b), i % 5, [float(v) for v in x]) for i, (a, b, x) in enumerate(zip(rng.integers(0, 2, 400), rng.integers(0, 2, 400), rng.normal(size=(400, 3))))]
    data = spark.createDataFrame(rows, "churn int, outreach int, fold int, x array<double>")
    task = lambda held: Task("churn", np.arange(3), Scaling(np.zeros(3), np.ones(3)), C.OUTCOME_LOGISTIC, ("fold", held), 1)
    jobs = []
    for held in ([0], range(5)):
        spark.sparkContext.setJobGroup(name := f"fits-{len(held)}", "")
        models = fit_logistics(data, [task(h) for h in held])
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)))
    assert len(models) == 5 and jobs[1] < 2 * jobs[0]
