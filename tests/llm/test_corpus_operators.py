"""Corpus operators on small rows, against plain-Python versions or values written out."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelift.llm import decontaminate, html_text, line_dedup, line_quality, markov, mixing, neighbours, secret_scan, simhash, token_count, url_filter
from carelift.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string, key string"


def docs(spark, rows):
    """Rows of (doc_id, text, source), with columns that clash with the operators' own names."""
    return spark.createDataFrame([(*r, *["a"] * (3 - len(r)), "x", "y") for r in rows], DOCS)


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("stone river cloud lamp green walk under seven paper house wind salt north".split()) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n)]


ODD = [(None, None, None), (1, None, "a"), (2, "", "a"), (3, " \t ", "b"), (4, "one", "b"), (4, "one", "b"), (5, "wörd " * 20000, None)]


def test_url_rules_by_hand(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = [("http://A.Example.NET/en/1?x#y", "example.net/en/", "allow"), ("https://b.net/en/", "net/", "block"), ("https://b.net", None, None), ("http://net.org/", None, None), (None, None, None), ("no scheme", None, None)]
    pages = spark.createDataFrame([(i, u, "host") for i, (u, _, _) in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert (got[0].host, got[0].path) == ("a.example.net", "/en/1") and (got[4].host, got[5].path) == ("", "")
    for i, (_, rule, verdict) in enumerate(urls):
        assert got[i].rule == rule and got[i].verdict == (verdict or got[i].verdict) and got[i].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_models_block_what_looks_like_rejected_urls(spark):
    urls = [f"http://{'-'.join(words(i, 2))}.com/{i}" for i in range(200)] + [f"http://casino-jackpot{i}.com/" for i in range(40)]
    # Run together, these words match no entry of the word list.
    pages = spark.createDataFrame(list(enumerate([*urls, "http://casinojackpotcasino.com/"])), "page_id long, url string")
    got = [r.verdict for r in url_filter.judge_urls(pages, {}).orderBy("page_id").collect()]
    assert got[200:] == ["block"] * 41 and got[:200].count("allow") >= 195


def test_log_ratio_matches_a_plain_version(spark):
    rows, letters = [("abab", True), ("abba", True), ("bbbb", False)], "ab"
    model = markov.fit_log_ratio(spark.createDataFrame(rows, "text string, wanted boolean"), letters)
    got = spark.createDataFrame([("aba",)], "s string").withColumn("r", model.scalar()).select(markov.log_ratio(F.col("s"), F.col("r"), letters)).first()[0]

    def logp(wanted):
        seen = [t for text, w in rows if w == wanted for t in zip("^^" + text, "^" + text, text)]
        total = 0.0
        for a, b, c in zip("^^aba", "^aba", "aba"):
            count = lambda f: sum(map(f, seen))
            short = (count(lambda t: t[1:] == (b, c)) + 4 / 3) / (count(lambda t: t[1] == b) + 4)
            total += np.log((count(lambda t: t == (a, b, c)) + 4 * short) / (count(lambda t: t[:2] == (a, b)) + 4))
        return total

    assert got == pytest.approx(logp(True) - logp(False))


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_fingerprints_within_three_bits_are_linked(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**62), 2**62, 150)
    near = [int(b) ^ sum(1 << int(x) for x in rng.choice(63, k, replace=False)) for b in base for k in (2, 3, 5)]
    fps = np.unique(np.array([*base, *near, 0, 7], np.int64))
    want = {int(f): int(f) for f in fps}
    changed = True
    while changed:
        changed = False
        for i, f in enumerate(fps):
            close = fps[np.bitwise_count(fps ^ f) <= 3]
            least = min(want[int(x)] for x in close)
            for x in map(int, close):
                changed |= want[x] != least
                want[x] = least
    got = dict(connected_components(simhash.link_fingerprints(spark.createDataFrame([(int(f),) for f in fps], "fp long"))).collect())
    assert {f: got.get(f, f) for f in want} == want


def test_large_buckets_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    fps = [(1 << 40) + x for x in range(64)]  # neighbours that share nearly all bits
    links = simhash.link_fingerprints(spark.createDataFrame([(f,) for f in fps], "fp long"))
    assert set(dict(connected_components(links).collect()).values()) == {fps[0]}


def test_thresholds_add_up_at_the_least_cost():
    costs = [{-1: 0, 0: 9, 1: 90}, {-1: 0, 0: 2, 1: 5}, {-1: 0, 0: 3, 1: 50}]
    assert simhash.share_thresholds(costs, 0) == (8, (-1, 1, 0))


def test_one_document_of_each_near_duplicate_group_stays(spark):
    long = " ".join(words(1, 3000))
    rows = [(9, long), (7, long), (8, long + " end"), (3, " ".join(words(2, 300))), *[r[:2] for r in ODD]]
    got = {(r.doc_id, r.text): r.component_id for r in simhash.near_duplicates(docs(spark, rows)).join(docs(spark, rows).distinct().select(F.xxhash64("text").alias("text_key"), "text").distinct(), "text_key").collect()}
    assert got[9, long] == got[7, long] == got[8, long + " end"] == 7 and got[2, ""] == got[3, " \t "] == 1
    kept = simhash.drop_near_duplicates(docs(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 7] and kept.columns == docs(spark, rows).columns
    assert simhash.near_duplicates(docs(spark, rows).limit(0)).count() == 0


def test_different_documents_without_an_id_all_stay(spark):
    texts = [" ".join(words(seed, 200)) for seed in range(20, 25)]
    kept = simhash.drop_near_duplicates(docs(spark, [(None, t) for t in [*texts, texts[0]]] + [(1, " ".join(words(30, 200)))]))
    assert sorted(r.text for r in kept.collect() if r.doc_id is None) == sorted(texts) and kept.count() == 6


def test_mix_meets_every_target_exactly(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), s) for i, s in enumerate(["a"] * 60 + ["b"] * 20 + ["c"] * 5 + [None] * 5)] + ODD[:5]
    got = mixing.plan_mix(docs(spark, rows)).toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all() and (got.taken >= 0).all()
    for target, part in got.groupby("target"):
        assert part.taken.sum() == int(target)
    assert got.drop_duplicates("target").target.sum() == pytest.approx(got["size"].sum())
    assert mixing.plan_mix(docs(spark, rows).limit(0)).count() == 0
    mix = mixing.mix_sources(docs(spark, rows))
    assert mix.columns == docs(spark, rows).columns
    assert mix.select(F.sum(mixing.count_words(F.col("text")))).first()[0] == got.taken.sum()


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3.0).collect()}
    assert got == {"a": 30.0, "b": 300.0, "c": 780.0, None: 0.0}


def lines_of(good, seed):
    text = [" ".join(words(seed + i, 12)).capitalize() + "." for i in range(4)]
    return "\n".join(text if good else [text[0], *(" ".join(w.upper() + "##" for w in x.split()) for x in text[1:])])


def test_line_model_tells_held_out_documents_apart(spark):
    rows = [(i, lines_of(i % 3 > 0, 10 * i), "a") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = line_quality.train_quality(docs(spark, rows), labels)
    scored = docs(spark, rows + ODD).select("doc_id", line_quality.held_out(F.col("doc_id")).alias("held"), line_quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored[:300] if r.held]
    assert held and all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and (r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held)


def test_line_marginals_match_all_label_sequences():
    x, _, first = line_quality.line_features([b"One line.\nTWO ##\nthree", b"x", b""])
    rng = np.random.default_rng(1)
    model = line_quality.LineModel(rng.normal(size=x.shape[1]), rng.normal(size=4))
    good, _ = model.marginals(x, first)
    total = np.zeros(4)
    for k in range(8):
        y = [k >> 2 & 1, k >> 1 & 1, k & 1]
        weight = np.exp(sum((2 * v - 1) * (x[i] @ model.weights) / 2 for i, v in enumerate(y)) + sum(model.steps[2 * a + b] for a, b in zip(y, y[1:])))
        total += weight * np.array([*y, 1])
    assert good[:3] == pytest.approx(total[:3] / total[3])


def test_neighbours_match_all_products(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16)).astype(np.float32)
    x[50:80] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (None, x[1].tolist()), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, []), (50, x[50].tolist())]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 20):
        s = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        want += [(q, int(j)) for j in np.lexsort((np.arange(300), -s)) if j != q][:7]
    assert [(r.query_id, r.vec_id) for r in got] == want
    few = neighbours.nearest_vectors(spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>"), "vec_id = 0", 7)
    assert few.count() == 2


def test_word_distance_matches_the_plain_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([bytes([rng.choice(b"abc")]) for _ in range(rng.randint(1, 9))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row = [i] + row
            old, row = row[1:], [i]
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        assert decontaminate.best_distance(a, b) == min(row)


def test_leaks_are_found_in_spite_of_edits(spark):
    item = words(7, 40)
    edited = item[:10] + ["other"] + item[11:30] + item[31:]
    rows = [(10, "Intro. " + " ".join(item).upper() + "!"), (11, "x " * 5000 + ",  ".join(edited)), (12, " ".join(item[:20])), (13, " ".join(words(8, 400))), *[r[:2] for r in ODD]]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (None, "...")], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.find_leaks(docs(spark, rows), bench).collect())) == [(10, 1, 0), (11, 1, 2)]
    assert decontaminate.drop_leaks(docs(spark, rows), bench).count() == len(rows) - 2
    assert decontaminate.find_leaks(docs(spark, rows), bench.limit(0)).count() == 0


def test_secret_spans_by_hand(spark):
    # All credentials here are made up for the test.
    random_text = "q7Zk2LmX9vTb4RwY8sHd3NcF"
    texts = ["é😀 Token = 'abcdef' x", "secret:token: abcdefgh", "AKIA" + "A1" * 8 + " AKIA12", "0f" * 12, f"see {random_text} here", "internationalisationandlocalisation " * 40]
    plain = [(1000 + i, " ".join("".join(words(20 * i + k, 3)) for k in range(20))) for i in range(40)]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + plain + [r[:2] for r in ODD]
    got = {r.doc_id: r.s for r in secret_scan.find_secrets(docs(spark, rows)).select("doc_id", secret_scan.span_list(F.col("found")).alias("s")).collect()}
    assert [got[100 + i] for i in range(6)] == ["assign:3:18", "", "access:0:20", "hex:0:24", "random:4:28", ""] and got[5] == got[1] == "" == "".join(got[i] for i, _ in plain)


def test_ordinary_identifiers_are_no_secrets(spark):
    # All keys here are made up for the test.
    plain = ["stoneRiverCloudLampsGreenWalk", "house_wind_salted_north_value", "com-river-paper-lamping-stones", "under/seven/walking/clouds/house", "RIVER_STONES_WINDING_NORTH"]
    keys = ["q7Zk2LmX9vTb4RwY8sHd3NcF", "Zx81kQmP0vLr5TnW7yBd2HsJ4", "9fGh3KlPqW8zXcVbN2mRtY6U"]
    corpus = [(1000 + i, " ".join("".join(words(20 * i + k, 3)) for k in range(20))) for i in range(40)]
    rows = [(i, f"see {t} here") for i, t in enumerate(plain + keys)] + corpus
    got = {r.doc_id: len(r.found) for r in secret_scan.find_secrets(docs(spark, rows)).collect()}
    assert [got[i] for i in range(8)] == [0] * 5 + [1] * 3


def test_lines_of_many_documents_go(spark):
    rows = [(i, f"own {i}\n Shared LINE\t\n\n{'twice' if i < 2 else i}") for i in range(10)] + [r[:2] for r in ODD]
    got = {(r.doc.doc_id, r.doc.text): r for r in line_dedup.drop_shared_lines(docs(spark, rows)).collect()}
    assert got[0, rows[0][1]].kept == "own 0\n\ntwice" and got[0, rows[0][1]].n_dropped == 1 and got[0, rows[0][1]].n_lines == 4
    assert got[1, None].kept == "" and got[1, None].n_lines == 1 and got[3, " \t "].kept == " \t "
    copies = docs(spark, [(i, "same text\nin all") for i in range(12)])
    assert sorted(r.kept for r in line_dedup.drop_shared_lines(copies, keep_first=True).collect()) == [""] * 11 + ["same text\nin all"]


def test_word_sums_equal_whole_encodings(spark):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    plain = token_count.Tokenizer.from_str(source)
    rng = random.Random(6)
    texts = ["".join(rng.choice([" ", " ", "\n", "\t", "a", "the", "Ñ", "!!", "12", "'s", " ", "😀", "\x1c", "<|endoftext|>"]) for _ in range(30)) for _ in range(1500)]
    got = docs(spark, list(enumerate(texts)) + [r[:2] for r in ODD]).select("text", token_count.count_tokens(F.col("text"), source).alias("n")).collect()
    assert all(r.n == len(plain.encode(r.text or "", add_special_tokens=False).ids) for r in got)


def test_article_text_without_its_surroundings(spark):
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><ul><li>Menu</ul></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; shoulders</h1><p>First <b>bold</b>
    line.<p>Second&nbsp;one<script>x("</p>")</script></p><div class="comments"><p>Nice!</p></div></article><footer>(c)</footer></body></html>"""
    bare = "<body><div class=top>Welcome to us</div><div><p>Own text {}</p></div></body>"
    rows = [(1, "http://a.com/1", page), (2, "http://a.com/2", None), (3, None, ""), *((i, f"http://b.com/{i}", bare.format(i)) for i in range(4, 9))]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")).collect()}
    assert got[1] == "Head & shoulders\nFirst bold line.\nSecond one" and got[2] == got[3] == ""
    assert got[4] == "Own text 4"


def article_texts(spark, rows):
    pages = spark.createDataFrame([(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate(rows)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><nav>Menu {}</nav><div>{}</div><div>{}</div></body>"
    one, two, *others = (" ".join(words(seed, 30)) for seed in range(40, 50))
    copies = [("a.com", page.format(i, one, two)) for i in range(2)]
    half = [("b.com", page.format(i, one, two)) for i in range(8)] + [("b.com", page.format(0, x, x[::-1])) for x in others]
    near = [("c.com", page.format(0, one, two) + f"<p>{i} views</p>") for i in range(3)]
    got = article_texts(spark, copies + half + near)
    assert got[:10] == [f"{one}\n{two}"] * 10 and got[10:18] == [f"{x}\n{x[::-1]}" for x in others]
    assert got[18:] == [f"{one}\n{two}\n{i} views" for i in range(3)]


def test_template_texts_inside_a_marked_article_go(spark):
    page = "<body><article><h1>{}</h1><p>{}</p>{}<p>Thanks for reading.</p></article></body>"
    own = [(" ".join(words(seed, 5)), " ".join(words(seed + 100, 30))) for seed in range(60, 66)]
    rows = [("a.com", page.format(*x, "<div class=box>Read it in our app</div>" if i < 4 else "")) for i, x in enumerate(own)]
    shared = [("b.com", f"<article><p>{x}</p><p>A common saying.</p></article>") for _, x in own[:2]]
    assert article_texts(spark, rows + shared) == ["\n".join(x) for x in own] + [f"{x}\nA common saying." for _, x in own[:2]]


def test_large_templates_reach_every_page_of_a_host(spark, monkeypatch):
    page = "<body><div>Home of all news</div><div>{}</div><p>Write to us</p></body>"
    own = [" ".join(words(seed, 30)) for seed in range(70, 90)]
    rows = [("a.com", page.format(x)) for x in own] + [("b.com", f"<p>{own[0]}</p>"), (None, f"<p>{own[1]}</p>")]
    sent = article_texts(spark, rows)
    monkeypatch.setattr(html_text, "SENT", -1)
    assert article_texts(spark, rows) == sent == [*own, own[0], own[1]]
