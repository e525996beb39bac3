"""Policy evaluation laws and split laws on small rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from carelift.operators import policy as P
from carelift.operators.splits import stratified_folds, stratified_holdout


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1000):
        t = int(rng.random() < 0.4)
        e = 0.2 + 0.6 * rng.random()
        score = round(rng.random(), 2)
        y = int(rng.random() < (0.3 - 0.15 * t * score))
        rows.append((3_000_000_000 + i, t, y, e, score))
    return spark.createDataFrame(rows, "member_id long, t int, y int, e double, score double"), rows


def _ipw(rows):
    w1 = sum(t / e for _, t, y, e, _ in rows)
    w0 = sum((1 - t) / (1 - e) for _, t, y, e, _ in rows)
    s1 = sum(t * y / e for _, t, y, e, _ in rows)
    s0 = sum((1 - t) * y / (1 - e) for _, t, y, e, _ in rows)
    return 0.0 if w0 < 30 or w1 < 30 else s0 / w0 - s1 / w1


def test_qini_end_point_is_overall_effect(scored):
    df, rows = scored
    curve = {r["bin"]: r for r in P.qini_curve(df).collect()}
    assert len(curve) == 101
    overall = _ipw(rows)
    assert curve[100]["saved"] == pytest.approx(overall * len(rows))
    assert curve[100]["saved_random"] == pytest.approx(overall * len(rows))
    assert curve[0]["n"] == 1


def test_top_fraction_matches_brute_force(scored):
    df, rows = scored
    ordered = sorted(rows, key=lambda r: (-r[4], r[0]))
    rep = {r["k_pct"]: r for r in P.uplift_report(df).collect()}
    for pct in (10, 30):
        n = max(1, round(pct / 100 * len(rows)))
        top = ordered[:n]
        assert rep[pct]["n"] == n
        assert rep[pct]["uplift"] == pytest.approx(_ipw(top))
        assert sum(rep[pct][f"n_t{a}y{b}"] for a in (0, 1) for b in (0, 1)) == n


def test_holdout_and_fold_laws(spark, scored):
    df, _ = scored
    members = df.select("member_id", F.col("y").alias("churn"), F.col("t").alias("outreach"))
    split = stratified_holdout(members).collect()
    by_stratum = {}
    for r in split:
        by_stratum.setdefault(r["stratum"], []).append(r["split_name"] == "holdout")
    for flags in by_stratum.values():
        assert abs(sum(flags) / len(flags) - 0.2) <= 1 / (2 * len(flags)) + 1e-12
    again = stratified_holdout(members.repartition(7)).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, again))
    folds = stratified_folds(members).collect()
    strata = {r["member_id"]: r["stratum"] for r in split}
    sizes = {}
    for r in folds:
        sizes.setdefault((strata[r["member_id"]], r["outcome_fold"]), 0)
        sizes[(strata[r["member_id"]], r["outcome_fold"])] += 1
    for s in by_stratum:
        counts = [sizes.get((s, f), 0) for f in range(5)]
        assert max(counts) - min(counts) <= 1


def test_variants_are_not_sent_through_the_driver(spark, monkeypatch):
    """Eight scores for each member are too many to broadcast, however small Spark takes them for."""
    seen = []
    monkeypatch.setattr(P, "evaluate_scores", lambda data, *_: seen.append(data) or data.selectExpr("'BASE' AS variant", "0D AS auqc", "0D AS auqc_raw", "0D AS saved10", "0D AS saved30"))
    rows = spark.range(9).selectExpr("id AS member_id", "0.1D AS tau", "0.2D AS p0", "1 AS t", "0 AS y", "0.5D AS e")
    P.variant_leaderboard(P.score_variants(rows), rows)
    assert "Broadcast" not in seen[0]._jdf.queryExecution().executedPlan().toString()
