"""Near-duplicate documents by SimHash, linked with the generalised pigeonhole principle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelift.llm.components import connected_components
from carelift.session import cut_lineage

BITS = 64

#: Numbers of bit groups that are weighed against each other.
GROUPS = (2, 3, 4)

#: Buckets with more fingerprints than this are compared block by block, each pair of blocks in its own task.
BLOCK = 4096


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The bits set in over half of the hashes of all shingles of ``words`` words, as a signed 64-bit number."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, seed) for x in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        counts += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fp`` of every document.

    A-Z is lower-cased and words are runs of other characters than ASCII white space. Texts
    with fewer words than a shingle have one shingle; null texts and those without words
    have the fingerprint 0.
    """

    @F.arrow_udf("long")
    def of_text(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x or b"", words, seed) for x in text.cast(pa.large_binary()).to_pylist()], pa.int64())

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), of_text("text").alias("fp"))


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints have both bits i and j, at place 64 i + j; one set of rows for each task."""
    both, n = np.zeros((BITS, BITS)), 0
    for batch in batches:
        bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        both, n = both + bits.T @ bits, n + len(bits)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n))], ["place", "n"])


def group_bits(together: np.ndarray, n: float, groups: int) -> list[list[int]]:
    """Split the bits into groups of like size whose bits are correlated with each other.

    Each group starts with the free bit that is most correlated with the other free bits and
    takes in, one by one, the bit most correlated with the group.
    """
    share = together / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    free, out = list(range(BITS)), []
    for left in range(groups, 0, -1):
        own = [max(free, key=lambda b: tie[b, free].sum())]
        free.remove(own[0])
        while len(own) < (len(free) + len(own)) // left:
            own.append(max(free, key=lambda b: tie[b, own].sum()))
            free.remove(own[-1])
        out.append(sorted(own))
    return out


def share_thresholds(costs: list[dict[int, float]], total: int) -> tuple[float, tuple[int, ...]]:
    """The cheapest thresholds, one for each group, that add up to ``total``; ``costs`` has each group's by threshold."""
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for cost in costs:
        best = {s: min((was + cost[t], (*ts, t)) for u, (was, ts) in best.items() for t in cost if u + t == s) for s in {u + t for u in best for t in cost}}
    return best[total]


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def plan_search(fps: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, by which fingerprints within ``max_bits`` bits are found.

    If every group i differed in more than t_i bits, with the t_i adding up to ``max_bits``
    less the number of groups plus 1, the whole would differ in more than ``max_bits``. So
    one group has to agree up to its threshold; at -1 a group isn't searched. The candidates
    of a group are counted for equal bits over all fingerprints, and from there estimated
    for more by how often each bit differs.
    """
    rows = fps.select("fp").mapInArrow(_bit_counts, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for r in rows:
        flat[r.place] = r.n
    together, n = flat[:-1].reshape(BITS, BITS), flat[-1]
    plans = {g: group_bits(together, n, g) for g in GROUPS if g <= max_bits + 1}
    masks = [(g, i, _mask(bits)) for g, groups in plans.items() for i, bits in enumerate(groups)]
    values = fps.select(F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(m)).alias("value")) for k, (_, _, m) in enumerate(masks)])).alias("x")).select("x.*")
    equal = {r.k: r.pairs for r in values.groupBy("k", "value").count().groupBy("k").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs")).collect()}

    one = np.diag(together) / max(n, 1)
    agree = one**2 + (1 - one) ** 2
    options = []
    for g, groups in plans.items():
        costs = []
        for i, bits in enumerate(groups):
            pairs = equal.get(masks.index((g, i, _mask(bits))), 0.0)
            differ, series = (1 - agree[bits]) / agree[bits], np.eye(1, max_bits + 2)[0]
            for w in differ:  # elementary symmetric sums: place t has the odds that just t bits differ
                series[1:] += w * series[:-1].copy()
            costs.append({-1: 0.0} | {t: pairs * series[: t + 1].sum() + n * sum(comb(len(bits), s) for s in range(t + 1)) for t in range(max_bits + 1)})
        cost, thresholds = share_thresholds(costs, max_bits - g + 1)
        options.append((cost, g, thresholds))
    _, g, thresholds = min(options)
    return [(bits, t) for bits, t in zip(plans[g], thresholds) if t >= 0]


def find_links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``keys`` between fingerprints that differ in up to ``max_bits`` bits.

    All pairs of a run are compared, but only a tree for each connected set comes back.
    """
    root = np.arange(len(fps))
    at, step = np.arange(len(fps)), 0
    while True:
        step += 1
        at = at[at + step < len(fps)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[(np.bitwise_count(fps[at] ^ fps[at + step]) <= max_bits) & (fps[at] != fps[at + step])]
        a, b = near, near + step
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, low, high = a[apart], b[apart], np.minimum(ra, rb)[apart], np.maximum(ra, rb)[apart]
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    tied = np.flatnonzero(root != np.arange(len(fps)))
    return fps[tied], fps[root[tied]]


def link_fingerprints(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fp`` within ``max_bits`` bits, directly or by way of others."""
    flips = []
    for k, (bits, t) in enumerate(plan_search(fps, max_bits)):
        own = F.col("fp").bitwiseAND(F.lit(_mask(bits)))
        for change in (c for s in range(t + 1) for c in combinations(bits, s)):
            value = own.bitwiseXOR(F.lit(_mask(change)))
            # Of two values that differ, the larger one is changed into the smaller one.
            flips.append(F.when(value <= own, F.xxhash64(F.lit(k), value)))
    probes = fps.select("fp", F.explode(F.array_compact(F.array(*flips))).alias("bucket"))
    large = probes.groupBy("bucket").count().where(F.col("count") > BLOCK).select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocks, own = F.coalesce("blocks", F.lit(1)), F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.xxhash64("bucket", F.least(x, own), F.greatest(x, own)))
    probes = probes.join(large, "bucket", "left").select(F.explode(F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(tiles)).alias("tile"), "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = fps = np.empty(0, np.int64)
        for batch in batches:
            keys, fps = (np.concatenate((x, y.to_numpy())) for x, y in zip((keys, fps), batch.columns))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last run may go on
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in find_links(keys[:whole], fps[:whole], max_bits)], ["a", "b"])
            keys, fps = keys[whole:], fps[whole:]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in find_links(keys, fps, max_bits)], ["a", "b"])

    return probes.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long").distinct()


def _with_components(docs: DataFrame, words: int, max_bits: int, seed: int) -> DataFrame:
    """``doc_id, text_key, fp``, the ``root`` fingerprint of the component, and ``component_id``, its smallest document id."""
    rows = cut_lineage(fingerprints(docs, words, seed))
    fps = cut_lineage(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(link_fingerprints(fps.select("fp"), max_bits))
    tied = fps.join(roots.withColumnRenamed("node", "fp"), "fp")
    named = tied.join(tied.groupBy("root").agg(F.min("first").alias("least")), "root").select("fp", "root", "least")
    # As a table of its own, this side leaves Spark free to split a fingerprint with very many copies over tasks.
    named = cut_lineage(fps.join(named, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), F.coalesce("least", "first").alias("component_id")))
    return rows.join(named, "fp").select("doc_id", "text_key", "fp", "root", "component_id")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """Return ``doc_id, text_key, fp, component_id`` with one row per document.

    Documents whose fingerprints differ in up to ``max_bits`` bits are linked; the component
    is the smallest id that can be reached, the document's own included. Empty and null texts
    share a fingerprint and so a component. Rows without an id never name a component, so one
    in which no row has an id is null; repeated rows are copies of each other; other columns
    are left out.
    """
    return _with_components(docs, words, max_bits, seed).drop("root")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """Keep one document of each component, the one with the smallest id, with all its columns.

    Components are told apart by their root, which those without any id have too.
    """
    marked = _with_components(docs, words, max_bits, seed)
    smallest = F.min(F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(-1)).alias("id_key"), "text_key"))
    stay = marked.groupBy("root").agg(smallest.alias("x")).select("x.id_key", "x.text_key")
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit(-1)).alias("id_key"), F.xxhash64("text").alias("text_key"))
    return rows.join(stay, ["id_key", "text_key"], "left_semi").dropDuplicates(["id_key", "text_key"]).select("doc.*")
