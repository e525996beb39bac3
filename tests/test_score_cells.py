"""Ranked members summed up by cells, against rows ranked one by one."""

import random

import pytest

from carelift.operators import policy as P
from carelift.operators.splits import seeded_random_scores


@pytest.mark.parametrize("together", [10_000, 150])
def test_cells_give_the_curve_and_report_of_ranked_members(spark, together):
    rng = random.Random(5)
    # Few distinct scores, so that many members tie and a stretch ends inside a tie.
    rows = [(i, g, int(rng.random() < 0.4), int(rng.random() < 0.3), 0.2 + 0.6 * rng.random(), rng.choice([-0.1, 0.0, 0.004, 0.2, 0.2, 0.2]))
            for i in range(700) for g in ("a", "b")]
    df = spark.createDataFrame(rows, "member_id long, g string, t int, y int, e double, score double").repartition(9)
    cells = P.score_cells(df, group_cols=["g"], ratios=[0.0, 0.1], together=together).cache()
    order = ["g", "bin"]
    found, known = (c.orderBy(*order).collect() for c in (P.curve_of_cells(cells, ["g"]), P.qini_curve(df, group_cols=["g"])))
    assert len(found) == len(known) == 202
    for a, b in zip(found, known):
        assert (a["n"], a["bin"]) == (b["n"], b["bin"]) and a["saved"] == pytest.approx(b["saved"])
    report = {(r["g"], r["k_pct"]): r for r in P.uplift_report(df, group_cols=["g"]).collect()}
    for r in P.evaluate_cells(cells, ["g"]).collect():
        own = [row for row in rows if row[1] == r["g"]]
        assert r["saved10"] == pytest.approx(report[r["g"], 10]["saved"]) and r["saved30"] == pytest.approx(report[r["g"], 30]["saved"])
        assert (r["n_pos"], r["n_guard"]) == (sum(row[5] > 0 for row in own), sum(row[5] > 0.005 for row in own))
        assert sum(c["above"][1] for c in cells.where(cells.g == r["g"]).collect()) == sum(row[5] > 0.1 for row in own)


def test_rows_with_a_configuration_get_its_draw(spark):
    members = spark.createDataFrame([(i,) for i in range(20)], "member_id long")
    drawn = seeded_random_scores(members)
    again = seeded_random_scores(drawn.withColumnRenamed("z", "first"))
    rows = again.collect()
    assert len(rows) == 300
    assert all(r["first"] == r["z"] for r in rows)
