"""Benchmark items inside documents, found in spite of small edits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII letters and digits and all other bytes above 127 make words; A-Z becomes small, the rest blank.
PLAIN = bytes(c + 32 if 65 <= c < 91 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Benchmark items are searched for in blocks of at most this many characters, each in a pass of its own.
BLOCK = 4_000_000

HIT = "array<struct<item_id:long,distance:int>>"


def plain_words(text: str) -> list[bytes]:
    """Words in lower case without punctuation."""
    return text.lower().encode("utf-8", "replace").translate(PLAIN).split()


def best_distance(pattern: list[bytes], words: list[bytes]) -> int:
    """Fewest words to insert, delete or replace to turn ``pattern`` into some stretch of ``words``.

    Myers' bit-parallel scheme: one column of the distance table is held as the bits of two
    whole numbers, for steps up and down, and is updated by a few operations for each word.
    """
    m = len(pattern)
    at: dict[bytes, int] = {}
    for i, word in enumerate(pattern):
        at[word] = at.get(word, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, m
    for word in words:
        same = at.get(word, 0)
        level = ((((same & up) + up) ^ up) | same | down) & full
        rise, fall = (down | ~(level | up)) & full, up & level
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(level | rise)) & full, rise & level
    return best


class ItemFinder:
    """Searches texts for benchmark items with up to ``max_error`` times as many wrong words as they have words."""

    def __init__(self, items: list[tuple[int, str]], max_error: float):
        self.items, pieces = [], {}
        for item_id, text in items:
            words = plain_words(text)
            if not words:
                continue
            budget = int(len(words) * max_error)
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(b" %b " % b" ".join(words[a:b]), []).append((len(self.items), a))
            self.items.append((item_id, words, budget))
        self.index = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.index.add_word(piece.decode("latin-1"), (len(piece), places))
        self.index.make_automaton()

    def find(self, text: str) -> list[dict[str, int]]:
        """Id and distance of every item in ``text``, each once."""
        if not self.items:
            return []
        words = plain_words(text)
        joined = (b" %b " % b" ".join(words)).decode("latin-1")
        best: dict[int, int] = {}
        tried = set()
        for end, (length, places) in self.index.iter(joined):
            place = joined.count(" ", 0, end - length + 1)
            for k, offset in places:
                item_id, pattern, budget = self.items[k]
                begin = place - offset
                if (k, begin) in tried or best.get(k) == 0:
                    continue
                tried.add((k, begin))
                distance = best_distance(pattern, words[max(0, begin - budget) : begin + len(pattern) + budget])
                if distance <= budget:
                    best[k] = min(distance, best.get(k, distance))
        return [{"item_id": self.items[k][0], "distance": d} for k, d in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size, read one partition at a time."""
    held, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        held.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK:
            yield held
            held, size = [], 0
    yield held


def _search(items: list[tuple[int, str]], max_error: float) -> Callable[[Column], Column]:
    @F.arrow_udf(HIT)
    def leaks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = ItemFinder(items, max_error)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
        for column in texts:
            yield pa.array([finder.find(text) if text else [] for text in column.to_pylist()], kind)

    return leaks


def mark_leaks(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.1) -> DataFrame:
    """``doc``, the whole input row, and ``leaks``: (item_id, distance) of each benchmark item in its text.

    Texts are compared by words in lower case without punctuation. An item with n words may
    have ``max_error`` * n wrong, missing or additional ones. It is cut into one piece more than
    that, so at least one piece is found unchanged; around each such piece the distance is
    computed. Null and empty texts and items take no part; items with repeated ids are all
    searched for.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.array().cast(HIT).alias("leaks"))
    for items in _blocks(benchmark):
        rows = rows.select("doc", F.concat("leaks", _search(items, max_error)(F.col("doc.text"))).alias("leaks"))
    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.1) -> DataFrame:
    """``doc_id, item_id, distance`` for each document and each benchmark item in it; clean documents have no row."""
    return mark_leaks(docs, benchmark, max_error).select("doc.doc_id", F.inline("leaks"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.1) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    return mark_leaks(docs, benchmark, max_error).where(F.size("leaks") == 0).select("doc.*")
