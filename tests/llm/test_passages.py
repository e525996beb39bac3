"""Removed passages against a plain search for every window."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from carelift.llm import passages
from carelift.llm.words import split_words


def plain(rows, window):
    first, out = {}, []
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    for i, w in split:
        for at in range(len(w) - window + 1) if i is not None else ():
            key = tuple(w[at : at + window])
            first[key] = min(i, first.get(key, i))
    for i, w in split:
        gone = {at + k for at in range(len(w) - window + 1) if i is not None and first[tuple(w[at : at + window])] < i for k in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def corpus(seed, n=120):
    """Texts made of fresh words, shared passages in changing surroundings, copies and near copies."""
    rng = random.Random(seed)
    fresh = lambda k: [f"w{rng.randrange(400)}" for _ in range(k)]
    shared = [fresh(k) for k in (9, 12, 14, 25, 60)]
    texts = []
    for _ in range(n):
        parts = [rng.choice([fresh(rng.randrange(1, 30)), rng.choice(shared), rng.choice(shared)[rng.randrange(5) :]]) for _ in range(rng.randrange(6))]
        texts.append([w for p in parts for w in p])
    for _ in range(n // 4):
        near = list(rng.choice(texts))
        texts.append([w if rng.random() < 0.97 else "changed" for w in near])
        texts.append(near)
    rng.shuffle(texts)
    space = [" ", "  ", "\n", "\t "]
    return [(rng.randrange(10**6), "".join(w + rng.choice(space) for w in t)) for t in texts]


@pytest.mark.parametrize("window,anchor,seed", [(12, 4, 1), (12, 12, 2), (13, 1, 3), (50, 16, 4)])
def test_removed_words_match_a_plain_search(spark, window, anchor, seed):
    rows = corpus(seed) + [(5, "same " * 100), (7, "same " * 70), (9, "a b " * 40), (9, "b a " * 40), (None, "same " * 80), (11, None), (12, ""), (13, "ünï cödé " * 30), (14, "ünï cödé " * 30), (14, "ünï cödé " * 30)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, kept string").repartition(5)
    got = [(r.doc.doc_id, r.n_words, r.n_removed, r.kept) for r in passages.drop_repeats(docs, window, anchor).collect()]
    assert sorted(got, key=str) == plain(rows, window)


def test_no_documents(spark):
    assert passages.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_least_of_next():
    values = np.array([3, 1, 1, 5, 0, 4, 4, 4, 2])
    for width in range(1, 9):
        assert passages.least_of_next(values, width).tolist() == [i + int(values[i : i + width].argmin()) for i in range(len(values) - width + 1)]


def test_equal_runs_of_words_have_equal_hashes():
    words = split_words(pa.array(["a b c d a b c", "x a b c"]))
    rolling = passages.RollingHash(words)
    three = rolling.of(np.arange(9), 3)
    assert three[0] == three[4] == three[8] and len(set(three.tolist())) == 7
