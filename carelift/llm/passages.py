"""Removal of passages that an earlier document holds, by relative Lempel-Ziv factors.

Texts are cut into reference blocks at places that the words themselves choose, so a passage is
cut alike wherever it stands. The index has the first document of each distinct block. Parsing
a document against it joins the blocks that an earlier document holds to factors. Only where a
factor ends, inside a block whose anchor other blocks share, are single windows looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelift.llm.words import PLACES, HashSet, Words, mix, place, slices, split_words
from carelift.session import cut_lineage

#: Bytes of text that a task works on at a time.
SLICE = 16 << 20

#: An odd number whose powers tell the places of words apart, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class RollingHash:
    """Hashes of any run of consecutive words, from sums over all words before it."""

    def __init__(self, words: Words):
        n = len(words.codes)
        power, self.back = (np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64))) for x in (BASE, INVERSE))
        self.sums = np.append(np.uint64(0), np.cumsum(mix(words.hashes())[words.codes] * power[:n], dtype=np.uint64))

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.back[start] + np.asarray(size, np.uint64))


def least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, the place of the least of ``width`` values from there on, the first of equal ones."""
    at, values, step = np.arange(len(values)), values.copy(), 1

    def halve(step: int) -> None:
        nonlocal at, values
        later = values[step:] < values[:-step]
        at, values = np.where(later, at[step:], at[:-step]), np.where(later, values[step:], values[:-step])

    while 2 * step <= width:
        halve(step)
        step *= 2
    if width > step:
        halve(width - step)
    return at


@dataclass
class Blocks:
    """Runs of ``n`` windows from word ``start`` on that have one anchor, the run of words with the least hash in all of them."""

    text: np.ndarray
    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    block: np.ndarray


def cut_blocks(words: Words, rolling: RollingHash, window: int, anchor: int) -> Blocks:
    """The reference blocks of some texts. A block's hash covers every word of its windows."""
    whole = np.flatnonzero(words.text[: 1 - window] == words.text[window - 1 :])
    if not len(whole):
        return Blocks(whole, whole, whole, rolling.sums[:0], rolling.sums[:0])
    lead = least_of_next(rolling.of(np.arange(len(words.codes) - anchor + 1), anchor), window - anchor + 1)[whole]
    new = np.flatnonzero(np.append(True, (np.diff(lead) != 0) | (np.diff(words.text[whole]) != 0)))
    start, n = whole[new], np.diff(np.append(new, len(whole)))
    return Blocks(words.text[start], start, n, rolling.of(lead[new], anchor), rolling.of(start, n + window - 1))


def _texts(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, RollingHash, Blocks]]:
    """Ids, keys and first words of some texts at a time, with their hashes and blocks."""
    for batch in batches:
        text = batch["text"].cast(pa.large_binary())
        for part in slices(batch, text, SLICE):
            words = split_words(part["text"])
            rolling = RollingHash(words)
            ids, keys = (part[name].to_numpy(zero_copy_only=False) for name in ("doc_id", "text_key"))
            yield ids, keys, np.searchsorted(words.text, np.arange(len(part))), rolling, cut_blocks(words, rolling, window, anchor)


def _site(ids: np.ndarray, keys: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(ids.astype(np.uint64) * np.uint64(3) + keys.view(np.uint64)) + start.astype(np.uint64))


def find_repeats(docs: DataFrame, window: int = 50, anchor: int = 16) -> DataFrame:
    """``doc_id, text_key, start, n``: the n windows from word ``start`` on are found in a document with a smaller id."""
    rows = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, b in _texts(batches, window, anchor):
            yield pa.RecordBatch.from_arrays([pa.array(b.anchor.view(np.int64))], ["anchor"])

    often = rows.mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    repeated = HashSet(often.select((F.pmod("anchor", F.lit(PLACES)) + 1).alias("place")))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, first, _, b in _texts(batches, window, anchor):
            own = np.flatnonzero(repeated.holds(b.anchor))
            text = b.text[own]
            columns = [ids[text], keys[text], (b.start[own] - first[text]).astype(np.int32), b.n[own].astype(np.int32), b.anchor[own].view(np.int64), b.block[own].view(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "text_key", "start", "n", "anchor", "block"])

    blocks = cut_lineage(rows.mapInArrow(index, "doc_id long, text_key long, start int, n int, anchor long, block long"))
    # As tables of their own, the sides of joins leave Spark free to split an anchor or block that is very common over tasks.
    first = cut_lineage(blocks.groupBy("anchor", "block").agg(F.min("doc_id").alias("first")))
    shared = first.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("shared"))
    parsed = blocks.join(cut_lineage(first.join(shared, "anchor")), ["anchor", "block"]).where("first < doc_id or shared")
    parsed = cut_lineage(parsed.select("doc_id", "text_key", "start", "n", (F.col("first") < F.col("doc_id")).alias("found")))

    def sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, start = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(place(_site(ids, keys, start)))], ["place"])

    ends = HashSet(parsed.where("not found").select("doc_id", "text_key", "start").mapInArrow(sites, "place long"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, first, rolling, b in _texts(batches, window, anchor):
            own = np.flatnonzero(ends.holds(_site(ids[b.text], keys[b.text], b.start - first[b.text])))
            block = np.repeat(own, b.n[own])
            start = b.start[block] + np.arange(len(block)) - np.repeat(np.cumsum(b.n[own]) - b.n[own], b.n[own])
            text = b.text[block]
            columns = [ids[text], keys[text], (start - first[text]).astype(np.int32), b.anchor[block].view(np.int64), rolling.of(start, window).view(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "text_key", "start", "anchor", "window"])

    windows = cut_lineage(rows.mapInArrow(look_up, "doc_id long, text_key long, start int, anchor long, window long"))
    known = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    single = windows.join(cut_lineage(known), ["anchor", "window"]).where("first < doc_id")
    return parsed.where("found").select("doc_id", "text_key", "start", "n").union(single.select("doc_id", "text_key", "start", F.lit(1)))


def drop_repeats(docs: DataFrame, window: int = 50, anchor: int = 16) -> DataFrame:
    """Return ``doc`` (the whole input row), ``n_words``, ``n_removed`` and ``kept``, the other words joined by a space.

    A word is removed if it lies in ``window`` consecutive words that a document with a smaller
    id holds too. Documents are judged as they came in, not as they are left.

    Null texts have no words. Rows without an id keep all their words and are no reference; of
    rows with one id, none is the earlier one. Texts of any length are parsed whole, and those
    shorter than the window stay as they are. An empty table gives no rows.
    """
    spans = find_repeats(docs, window, anchor).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        batch = pa.RecordBatch.from_arrays([texts.cast(pa.large_binary()), spans], ["text", "spans"])
        for part in slices(batch, batch["text"], SLICE):
            words = split_words(part["text"])
            first = np.searchsorted(words.text, np.arange(len(part) + 1))
            own = np.repeat(np.arange(len(part)), pc.list_value_length(part["spans"]).fill_null(0))
            start, n = (column.to_numpy(zero_copy_only=False) for column in part["spans"].flatten().flatten())
            cover = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(cover, first[own] + start, 1)
            np.add.at(cover, first[own] + start + n + window - 1, -1)
            stay = np.cumsum(cover)[:-1] == 0
            left = np.append(0, np.cumsum(stay))[first]
            lists = pa.LargeListArray.from_arrays(pa.array(left), words.names.take(pa.array(words.codes[stay])))
            kept = pc.binary_join(lists, pa.scalar(b" ", pa.large_binary()))
            kept = pa.Array.from_buffers(pa.large_string(), len(kept), kept.buffers()).cast(pa.string())
            out.append(pa.StructArray.from_arrays([pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(left)), kept], ["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    rows = rows.join(spans, ["doc_id", "text_key"], "left").select("doc", cut("doc.text", "spans").alias("x"))
    return rows.select("doc", "x.*")
