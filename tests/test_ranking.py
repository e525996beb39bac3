"""Distributed ranking against plain Python sorting, over several ranges."""

import random

from carelift.operators.ranking import average_rank, global_rank, running_totals


def test_global_rank_matches_sort_across_ranges(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([0.1, 0.2, 0.3, None]) if i % 11 else 0.2, rng.randint(0, 2)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, s double, g int").where("s is not null")
    ranked = global_rank(df, [("s", False), ("id", True)], ["g"])
    got = {(r["g"], r["id"]): r["rank"] for r in ranked.collect()}
    for g in range(3):
        part = sorted([r for r in rows if r[2] == g and r[1] is not None], key=lambda r: (-r[1], r[0]))
        for pos, r in enumerate(part, start=1):
            assert got[(g, r[0])] == pos


def test_running_totals_are_prefix_sums(spark):
    rows = [(i, float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v double")
    out = running_totals(df, [("id", True)], {"cum": df.v}).collect()
    expect, acc = {}, 0.0
    for i, v in rows:
        acc += v
        expect[i] = acc
    assert {r["id"]: r["cum"] for r in out} == expect
    assert {r["group_rows"] for r in out} == {300}


def test_average_rank_shares_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 3.0), (3, 5.0), (4, None), (5, 1.0)], "member_id long, tau double")
    got = {r["member_id"]: r["avg_rank"] for r in average_rank(df, "tau").collect()}
    assert got == {1: 1.5, 3: 1.5, 2: 3.0, 5: 4.0, 4: None}
