"""The tree of shared beginnings against a plain one. All turns are made up for the test."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from carelift.llm import prefix_tree


def plain(rows, ids=()):
    talks = {i: [] for i in ids if i is not None}
    for i, turn, role, text in rows:
        if i is not None:
            talks.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: tuple(x[2:] for x in sorted(t)) for i, t in talks.items()}
    members = defaultdict(list)
    for i, t in sorted(talks.items()):
        for d in range(len(t) + 1):
            members[t[:d]].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
    digest = lambda p: sha256(",".join(str(i) for i in members[p] if talks[i] == p).encode()).hexdigest()
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items())


def talks(seed, n):
    """Conversations that branch off earlier ones at any turn, up to 30 turns long."""
    rng, kept, rows = random.Random(seed), [[]], []
    for i in rng.sample(range(-50, 10 * n), n):
        old = rng.choice(kept)
        new = old[: rng.randrange(len(old) + 1)] if rng.random() < 0.8 else list(old)
        new = new + [(rng.choice(["user", None]), rng.choice(["yes", "no  no", "", None, "tell me\tmore"])) for _ in range(rng.choice([0, 0, 1, 3, 12]))]
        new = new[:30]
        kept.append(new)
        rows += [(i, at, role, text) for at, (role, text) in enumerate(new)]
    rng.shuffle(rows)
    return rows


KINDS = "conv_id long, turn long, role string, text string, key string, level int"


def tree(spark, rows, ids=None):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], KINDS).repartition(3)
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in prefix_tree.prefix_tree(frame, ids).collect())


@pytest.mark.parametrize("seed,n", [(1, 60), (2, 150)])
def test_tree_matches_a_plain_one(spark, seed, n):
    rows = talks(seed, n)
    ids = [10**6, 10**6 + 1, None, rows[0][0]]
    assert tree(spark, rows, ids) == plain(rows, ids)


def test_odd_rows(spark):
    rows = [(None, 0, "user", "a"), (1, None, "user", "first"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, None, None), (3, 5, "", ""), (4, 0, "user", "word " * 20000), (5, 0, "user", "word " * 20000)]
    assert tree(spark, rows) == plain(rows)
    assert tree(spark, rows[:1]) == [] and tree(spark, rows[1:2]) == plain(rows[1:2])


def test_ends_of_many_conversations(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        rows = [(i, 0, "user", "hello") for i in range(1000)] + [(5000, 0, "user", "bye")]
        assert tree(spark, rows) == plain(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
