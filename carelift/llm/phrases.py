"""Phrases whose words stand together more often than by chance, by level-wise frequent-set mining.

A phrase is found at most as often as each phrase within it. So Spark counts words and pairs first,
and then phrases of one more word each time, but only where both phrases that are a word shorter are
frequent in the whole corpus. These counts go by hash and grow no faster than the text. A last pass
counts what is left by its words, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelift.llm.words import PLACES, HashSet, Words, mix, slices, split_words
from carelift.session import cut_lineage

#: Bytes that end a piece of text, and those between its words.
ENDS, GAPS = b".,;:!?\n\x0b\f\r", b" \t"

#: Bytes of text in a shard. Larger ones report a phrase less often and need more memory.
SHARD = 32 << 20

#: Parts in which a language's phrases are ranked before the best of all parts are ranked together.
PARTS = 64


@dataclass
class Shard:
    """Some texts of a task: their words, and each one's language by number."""

    words: Words
    langs: list[str]
    lang: np.ndarray


@dataclass
class Runs:
    """Distinct phrases of one length: where each is first found, how often, and its hash."""

    length: int
    first: np.ndarray
    n: np.ndarray
    hashes: np.ndarray


def shards(batches: Iterator[pa.RecordBatch], most: int = SHARD) -> Iterator[Shard]:
    """The (lang, text) rows of a task, some ``most`` bytes of text at a time."""
    held, size = [], 0

    def shard() -> Shard:
        rows = pa.Table.from_batches(held).combine_chunks()
        lang, text = (rows[name].chunk(0) for name in ("lang", "text"))
        lang, words = lang.dictionary_encode(), split_words(text, GAPS, ENDS, lower=True)
        codes = lang.indices.to_numpy(zero_copy_only=False)
        return Shard(words, lang.dictionary.to_pylist(), codes[words.text])

    for batch in batches:
        batch = pa.RecordBatch.from_arrays([batch["lang"].cast(pa.large_string()), batch["text"].cast(pa.large_binary())], ["lang", "text"])
        for part in slices(batch, batch["text"], most // 8):
            own = pc.sum(pc.binary_length(part["text"])).as_py()
            if held and size + own > most:
                yield shard()
                held, size = [], 0
            held.append(part)
            size += own
    if held:
        yield shard()


def frequent_runs(shard: Shard, longest: int, keep: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], free: int | None = None) -> Iterator[Runs]:
    """The phrases of a shard that ``keep`` wants by counts, languages and hashes, the shorter ones first.

    A phrase is counted only where ``keep`` wants both phrases that are one word shorter. Phrases of
    ``free`` words or more are wanted without asking.
    """
    words = shard.words
    names = words.hashes()
    hashes = np.array([xxhash.xxh64_intdigest(lang) for lang in shard.langs], np.uint64)
    at, number = np.arange(len(words.codes), dtype=np.int32), shard.lang
    keys = shard.lang.astype(np.int64) * len(words.names) + words.codes
    for length in range(1, longest + 1):
        order = np.argsort(keys)
        new = np.flatnonzero(np.diff(keys[order], prepend=-1))
        del keys
        first, n = at[order[new]], np.diff(np.append(new, len(order)))
        codes = np.empty(len(order), np.int32)
        codes[order] = np.repeat(np.arange(len(new), dtype=np.int32), n)
        del order, new
        hashes = mix(hashes[number[first]] * np.uint64(3) + names[words.codes[first + length - 1]])
        wanted = keep(n, shard.lang[first], hashes) if free is None or length < free else np.ones(len(n), bool)
        yield Runs(length, first[wanted], n[wanted], hashes[wanted])
        number = np.full(len(words.codes) + 1, -1, np.int32)
        number[at] = np.where(wanted[codes], codes, -1)
        at = at[(number[at] >= 0) & (number[at + 1] >= 0)]
        at = at[words.piece[at] == words.piece[at + length]]
        keys = number[at].astype(np.int64) * len(first) + number[at + 1]


def frequent_hashes(rows: DataFrame, length: int, min_count: int, shorter: HashSet | None) -> DataFrame:
    """``hash`` of all phrases of ``length`` words found ``min_count`` times, given the frequent ones that are ``shorter``; at first of words too."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            for runs in frequent_runs(shard, length, lambda n, lang, hashes: shorter.holds(hashes), length if shorter else 1):
                if runs.length == length or shorter is None:
                    yield pa.RecordBatch.from_arrays([pa.array(runs.hashes.view(np.int64)), pa.array(runs.n)], ["hash", "n"])

    counts = rows.mapInArrow(mine, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return cut_lineage(counts.where(F.col("n") >= min_count).select("hash"))


def count_phrases(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``lang, phrase, length, n`` of all phrases found ``min_count`` times or more, and of the empty one, found at every word."""
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = candidates = None
    for length in range(2, max(longest, 3)):
        found = frequent_hashes(rows, length, min_count, candidates)
        frequent = found if frequent is None else frequent.union(found)
        candidates = HashSet(frequent.select((F.pmod("hash", F.lit(PLACES)) + 1).alias("place")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            words, langs = shard.words, pa.array(shard.langs, pa.string())
            total = np.bincount(shard.lang, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([langs, pa.array([b""] * len(langs), pa.binary()), pa.array(np.zeros(len(langs), np.int32)), pa.array(total)], ["lang", "phrase", "length", "n"])
            for runs in frequent_runs(shard, longest, lambda n, lang, hashes: candidates.holds(hashes), max(longest, 3)):
                parts = [words.names.take(pa.array(words.codes[runs.first + i])) for i in range(runs.length)]
                phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(shard.lang[runs.first])), phrase, pa.array(np.full(len(phrase), runs.length, np.int32)), pa.array(runs.n)], ["lang", "phrase", "length", "n"])

    counts = rows.mapInArrow(count, "lang string, phrase binary, length int, n long").groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
    return cut_lineage(counts.where((F.col("n") >= min_count) | (F.col("length") == 0)).withColumn("phrase", F.col("phrase").cast("string")))


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, cover: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts have A-Z lower-cased and end a piece at punctuation and line ends; phrases lie within
    pieces. ``a``, ``l`` and ``r`` count the phrase and its two parts, and ``n`` all words. The
    score 1000 a n / (l r), rounded down, is that of the weakest cut. A phrase is left out if a
    longer one around it is found at least ``cover`` percent as often.

    A null language is ``und``, a null text is empty, and repeated rows count each time. Texts of
    any length are read whole. An empty table gives no rows, and other columns are ignored.
    """
    found = count_phrases(docs, longest, min_count)
    words, k = F.split("phrase", " "), F.col("cut")
    part = lambda at, size: F.array_join(F.slice(words, at, size), " ")
    cuts = found.where("length > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "length", F.col("n").alias("a"), "cut", part(F.lit(1), k).alias("left"), part(k + 1, F.col("length") - k).alias("right"))
    # A longer phrase around this one isn't found more often than one that is a single word longer.
    ends = [cuts.where(F.col("length") - F.col("cut") == 1).select("lang", F.col("left").alias("phrase"), "a"), cuts.where("cut = 1").select("lang", F.col("right").alias("phrase"), "a")]
    around = ends[0].union(ends[1]).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ = cuts.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a")))

    count = lambda side, name: found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = open_.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    scored = scored.join(found.where("length = 0").select("lang", "n"), "lang")
    whole = lambda name: f"cast({name} as decimal(38, 0))"
    score = F.expr(f"1000 * {whole('a')} * {whole('n')} div ({whole('l')} * {whole('r')})").alias("score")
    best = scored.select("*", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("x"))
    best = best.select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    first = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
