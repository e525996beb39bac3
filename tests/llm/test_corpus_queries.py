"""The corpus jobs over whole tables, and every stage of the pipeline, against plain Python."""

import os
import re
import shutil
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from carelift.llm import queries as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = "\t\n\v\f\r "
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def digest(text):
    return sha256(text.encode()).hexdigest()


def fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest id that each one is linked to by fingerprints at most three bits apart."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in prints}


def common_lines(texts):
    """The keys of lines in ten texts or more."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    seen = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    return key, {k for k, n in seen.items() if n >= 10}


def test_url_parts_and_rules(spark, folder):
    got = {r.page_id: r for r in Q.filter_urls(spark, folder).collect()}
    for page in table(spark, folder, "pages"):
        start = (page.url or "").partition("://")[2]
        host = re.split("[/?#]", start)[0]
        path = re.split("[?#]", start[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [r for r in Q.URL_RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        row = got[page.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == Q.URL_RULES[rule] if rule else row.verdict in ("allow", "block")


def test_near_duplicate_groups(spark, folder):
    prints = {r.doc_id: fingerprint(r.text) for r in table(spark, folder, "documents")}
    want = {i: (f"{prints[i]:016x}", root) for i, root in groups(prints).items()}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in Q.near_duplicate_groups(spark, folder).collect()} == want


def test_mix_by_source(spark, folder):
    docs = {r.doc_id: (r.source, len(WORD.findall(r.text or ""))) for r in table(spark, folder, "documents")}
    sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while len(targets) < len(order):
        left, open_ones = sum(sizes.values()) - sum(targets.values()), [s for s in order if s not in targets]
        shares = {s: Fraction(left * weights[s], sum(weights[s] for s in open_ones)) for s in open_ones}
        full = {s: 3 * sizes[s] for s in open_ones if shares[s] > 3 * sizes[s]}
        targets |= full or shares
    taken = Counter()
    for r in Q.mix_by_source(spark, folder).collect():
        source, size = docs[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and 0 <= r.taken <= 3 * size
        assert r.target == pytest.approx(float(targets[source]))
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)


def test_fixed_secret_patterns(spark, folder):
    patterns = [(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    texts = {r.doc_id: r.text or "" for r in table(spark, folder, "documents")}
    for row in Q.scan_secrets(spark, folder).collect():
        found = [(m.start(), kind, m.end()) for kind, (p, group, least) in enumerate(patterns) for m in re.finditer(p, texts[row.doc_id]) if len(m[group]) >= least]
        spans = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found)]
        counts = Counter(kind for _, kind, _ in found)
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (counts[0], counts[1], counts[2], digest(",".join(spans)))
        assert set(spans) <= set(row.spans.split(",")) | {""}


def test_common_lines_go(spark, folder):
    texts = {r.doc_id: r.text for r in table(spark, folder, "documents")}
    key, common = common_lines(texts.values())
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in common]
        want[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert {r.doc_id: tuple(r)[1:] for r in Q.drop_common_lines(spark, folder).collect()} == want


def test_token_counts(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in table(spark, folder, "documents")}
    counts = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    want = {i: (len(text.encode()), counts[i], counts[i] > 512) for i, text in texts.items()}
    assert {r.doc_id: tuple(r)[1:] for r in Q.count_document_tokens(spark, folder).collect()} == want


def test_pipeline_stages(spark, folder, tmp_path):
    """Each stage's effect on what the one before it kept."""
    docs, steps = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        steps.append(docs.collect())
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    good, lines, unique, clean, mixed = ({r.doc_id: r.text for r in rows} for rows in steps)

    scores = {r.doc_id: r.predicted for r in Q.score_quality(spark, folder).collect()}
    assert set(good) == {i for i, wanted in scores.items() if wanted}

    key, common = common_lines(good.values())
    holders = defaultdict(set)
    assert set(lines) == set(good)
    for i, text in lines.items():
        left = (text or "").split("\n")
        assert [x for x in left if key(x) not in common] == [x for x in (good[i] or "").split("\n") if key(x) not in common]
        for k in {key(x) for x in left} & common:
            holders[k].add(i)
    assert set(holders) == common and all(len(x) == 1 for x in holders.values())

    assert set(unique) == set(groups({i: fingerprint(text) for i, text in lines.items()}).values())

    items = [" ".join(WORD.findall(r.text)) for r in table(spark, folder, "benchmark") if r.text and len(WORD.findall(r.text)) > 5]
    assert set(clean) <= set(unique) and not any(item in " ".join(WORD.findall(text or "")) for text in clean.values() for item in items)
    assert set(mixed) <= set(clean) and mixed


def test_pipeline_without_documents(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{source}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
