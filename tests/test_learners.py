"""Model frame, encoder and the logistic two-model learner on small rows built here."""

import math
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from carelift.operators import learners as L


@pytest.fixture(scope="module")
def frame(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        plan = rng.choice(["basic", "premium", None])
        x = rng.gauss(0, 1)
        t = int(rng.random() < 0.5)
        y = int(rng.random() < (0.6 if x > 0 else 0.2) - 0.1 * t)
        rows.append((i, y, t, x, plan, bool(i % 2)))
    df = spark.createDataFrame(rows, "member_id long, churn int, outreach int, x double, plan_type string, flag boolean")
    return L.model_frame(df.withColumn("signup_date", F.lit(None).cast("date")))


def test_model_frame_fills_and_types(frame):
    assert frame.numeric == ("x", "flag")
    assert frame.categorical == ("plan_type",)
    assert "signup_date" not in frame.df.columns
    assert frame.df.where(F.col("plan_type").isNull()).count() == 0


def test_encoder_zscores_and_codes_unseen_as_zeros(spark, frame):
    enc = L.fit_encoder(frame.df, frame.numeric, frame.categorical)
    out = enc.transform(frame.df).select(vector_to_array("features").alias("v")).collect()
    xs = [r.v[0] for r in out]
    assert sum(xs) / len(xs) == pytest.approx(0.0, abs=1e-9)
    assert (sum(v * v for v in xs) / len(xs)) == pytest.approx(1.0)
    unseen = spark.createDataFrame([(0.0, 1.0, "gold")], "x double, flag double, plan_type string")
    v = enc.transform(unseen).select(vector_to_array("features").alias("v")).first().v
    assert v[2:] == [0.0] * (len(v) - 2)


def test_t_learner_predicts_both_arms(frame):
    train = L.ModelFrame(frame.df.where("member_id < 240"), frame.numeric, frame.categorical)
    target = frame.df.where("member_id >= 240")
    out = L.t_learner(train, target, L.LearnerSpec("A_logreg_tlearner")).collect()
    assert len(out) == 60
    for r in out:
        assert 0 < r.p0 < 1 and 0 < r.p1 < 1
        assert r.tau == pytest.approx(r.p0 - r.p1)


def test_explanations_add_up_to_the_log_odds(spark, frame):
    models = L.fit_arms(frame, L.LearnerSpec("A_logreg_tlearner"))
    # Made-up members, one with a plan that no training member has.
    target = spark.createDataFrame([(1, 0.5, "basic", 1.0), (2, 0.5, "gold", 0.0), (3, -2.0, "NA", 0.0)], "member_id long, x double, plan_type string, flag double")
    parts = {(r.member_id, r.feature): (r.effect_p0, r.effect_p1) for r in models.explain(target, frame.df).collect()}
    assert len(parts) == 3 * 4 and parts[1, "x"] == parts[2, "x"] and len({parts[i, "(average)"] for i in (1, 2, 3)}) == 1
    for r in models.predict(target).collect():
        for arm, p in enumerate((r.p0, r.p1)):
            assert sum(v[arm] for (member, _), v in parts.items() if member == r.member_id) == pytest.approx(math.log(p / (1 - p)))
    own = models.explain(frame.df, frame.df).where("feature != '(average)'").groupBy("feature").agg(F.avg("effect_p0").alias("a"), F.avg("effect_p1").alias("b"))
    assert all(abs(r.a) < 1e-9 and abs(r.b) < 1e-9 for r in own.collect())
