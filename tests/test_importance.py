"""The areas of shuffled scores, and how rows meet their donors."""

import numpy as np

from carelift.operators.importance import pair_donors


def test_donors_are_not_sent_through_the_driver(spark):
    pairs = pair_donors(spark.range(50).withColumnRenamed("id", "member_id"), 2, 1)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().toString()
    rows = pairs.collect()
    assert {(r["repeat"], r.donor) for r in rows} == {(r, m) for r in (1, 2) for m in range(50)}
    assert all(r.donor != r.member_id for r in rows)
