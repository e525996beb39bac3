"""Phrases against a plain count of all of them."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carelift.llm import phrases, words

TEXTS = ["The old mill. The old mill runs, the old mill stands!", "the OLD mill\nruns on\tand on and on and on", "a a a a a a", "ÉTÉ x été x Été x", "", None, " \t", "word " * 3000, "x.y,z the old"]
ROWS = [(i, text, lang) for i, (text, lang) in enumerate([(t, lang) for t in TEXTS for lang in ("en", "en", None, "und", "")])]


def plain(rows, longest, min_count, cover, top):
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, tuple(w[i : i + k])) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    found = {key: a for key, a in f.items() if a >= min_count}
    out = []
    for (lang, p), a in found.items():
        inside = any(g == lang and len(q) > len(p) and 100 * b >= cover * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for (g, q), b in found.items())
        if len(p) > 1 and not inside:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            out.append((lang, -score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n[lang]))
    ranks = Counter()
    rows = []
    for lang, score, a, phrase, left, right, total in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, total, -score))
    return rows


@pytest.mark.parametrize("longest,min_count,cover,top", [(5, 4, 100, 2000), (3, 2, 60, 3), (2, 1, 100, 50)])
def test_phrases_match_a_plain_count(spark, monkeypatch, longest, min_count, cover, top):
    docs = spark.createDataFrame([(*r, 7, "x") for r in ROWS], "doc_id long, text string, lang string, n long, phrase string").repartition(5)
    got = phrases.collocations(docs, longest, min_count, cover, top).collect()
    assert sorted(map(tuple, got)) == plain(ROWS, longest, min_count, cover, top)


def test_only_phrases_frequent_in_all_texts_are_looked_for(spark):
    """However little text a task has, phrases found less often than asked for are dropped before the last pass."""
    texts = [f"old mill number {i} number {i}" for i in range(8)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(8)
    short = phrases.frequent_hashes(docs, 2, 8, None)
    assert short.count() == 5  # old, mill, number, old mill, mill number
    held = words.HashSet(short.selectExpr(f"pmod(hash, {words.PLACES}) + 1 AS place"))
    assert phrases.frequent_hashes(docs, 3, 8, held).count() == 1


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_small_shards_hold_every_text():
    batch = pa.RecordBatch.from_pydict({"lang": ["a"] * 50, "text": [f"w{i} " * i for i in range(50)]})
    found = Counter()
    for shard in phrases.shards(iter([batch, batch]), 300):
        for runs in phrases.frequent_runs(shard, 1, lambda n, lang, hashes: n > 0):
            found.update(dict(zip([shard.words.names[shard.words.codes[i]].as_py() for i in runs.first], runs.n.tolist())))
    assert found == {f"w{i}".encode(): 2 * i for i in range(1, 50)}


def test_words_of_sliced_texts():
    texts = pa.array(["skipped", "Ab cd", None, "ef\tÀb", "", "g.h"]).slice(1)
    got = words.split_words(texts, b" \t", b".", lower=True)
    assert [got.names[i].as_py().decode() for i in got.codes] == ["ab", "cd", "ef", "Àb", "g", "h"]
    assert got.text.tolist() == [0, 0, 2, 2, 4, 4] and (np.diff(got.piece) > 0).tolist() == [False, True, False, True, True]


def test_a_hash_set_lacks_nothing(spark):
    hashes = words.mix(np.arange(1000, dtype=np.uint64))
    held = words.HashSet(spark.createDataFrame([(int(x),) for x in words.place(hashes)], "place long"))
    assert held.holds(hashes).all() and held.holds(words.mix(np.arange(5000, 6000, dtype=np.uint64))).sum() < 5
