"""Words of whole batches of texts as arrays of numbers, and a set of fixed size that goes to every task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space.
SPACE = b" \t\n\x0b\f\r"

#: Places in a hash set; 16 MB however many keys there are.
PLACES = 1 << 27

#: Places in one row of ``bitmap_construct_agg``.
BUCKET = 32768


@dataclass
class Words:
    """The words of some texts one after the other: ``names[codes[i]]`` is word i."""

    codes: np.ndarray
    names: pa.Array
    text: np.ndarray  # the number of the text that a word is in
    piece: np.ndarray  # a number that grows where a text or a part of it ends

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return np.fromiter((xxhash.xxh64_intdigest(x.as_buffer()) for x in self.names), np.uint64, len(self.names))


def split_words(texts: pa.Array, gaps: bytes = SPACE, ends: bytes = b"", lower: bool = False) -> Words:
    """Split texts at the bytes ``gaps`` and ``ends``; the latter end a piece too. ``lower`` is for A-Z only."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = np.zeros(256, np.uint8)
    kind[list(gaps)], kind[list(ends)] = 1, 2
    kinds = kind[data]
    inside, breaks = kinds == 0, np.flatnonzero(kinds == 2)
    del kinds
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    edge[borders] = inside[borders]
    starts = np.flatnonzero(edge)
    edge[:-1] = inside[:-1] & (~inside[1:] | edge[1:])
    edge[-1:] = inside[-1:]
    places = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(np.flatnonzero(edge) - starts + 1, out=places[1:])
    letters = data[inside]
    del edge, inside
    if lower:
        letters[(letters >= 65) & (letters <= 90)] += 32
    text = (np.searchsorted(offsets, starts, "right") - 1).astype(np.int32)
    piece = text + np.searchsorted(breaks, starts).astype(np.int32)
    del starts, breaks
    words = pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(places), pa.py_buffer(letters)]).dictionary_encode()
    return Words(words.indices.to_numpy(zero_copy_only=False), words.dictionary, text, piece)


def slices(batch: pa.RecordBatch, texts: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of up to ``most`` bytes of text, or of one row that is longer."""
    size = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def place(hashes: np.ndarray) -> np.ndarray:
    """The places of hashes in a set, counted from 1."""
    return (hashes % np.uint64(PLACES)).astype(np.int64) + 1


class HashSet:
    """A set of hashes in ``PLACES`` bits: it may hold others too, but never lacks one that was put in."""

    def __init__(self, places: DataFrame, column: str | Column = "place"):
        """Spark builds the bits from the places of all hashes; the driver gets at most 16 MB."""
        at = F.col(column) if isinstance(column, str) else column
        rows = places.groupBy(F.bitmap_bucket_number(at).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        bits = np.zeros(PLACES // 8, np.uint8)
        for row in rows.collect():
            bits[(row.k - 1) * BUCKET // 8 : row.k * BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
        self.bits: Broadcast = places.sparkSession.sparkContext.broadcast(bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = place(hashes) - 1
        return (self.bits.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
