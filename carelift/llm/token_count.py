"""Token counts of a byte-level BPE tokenizer, without moving any words between tasks.

Byte-level tokenizers never join what stands before a space to what follows it, so a text's
count is the sum over its words, each with the space before it. The lengths of the frequent
words, those that the vocabulary holds whole, go to every task as a table of fixed size. All
other words are encoded once and kept in a cache of the worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A worker's cache is emptied when it holds more words than this.
CACHE = 500_000

#: Longer runs of white space around a space, which the tokenizer may cut elsewhere.
WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")


def _lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def frequent_words(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the words that the vocabulary holds whole with the space before them."""
    space = "Ġ"  # how byte-level vocabularies write a space
    words = [x[1:] for x in tokenizer.get_vocab() if x.startswith(space) and x[1:].isascii() and x[1:]]
    return dict(zip(words, _lengths(tokenizer, [" " + x for x in words])))


class TokenCounter:
    """Counts the tokens of texts by words, through a table of frequent words and a cache of the others."""

    def __init__(self, source: str, frequent: dict[str, int]):
        self.tokenizer, self.frequent, self.known = Tokenizer.from_str(source), frequent, dict(frequent)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [x["content"] for x in json.loads(source)["added_tokens"]]

    def count(self, text: str) -> int:
        """Tokens of a text; one with wide white space or special strings in it is encoded whole."""
        if WIDE_SPACE.search(text) or any(x in text for x in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *words = text.split(" ")
        if new := list(set(words).difference(self.known)):
            if len(self.known) > CACHE:
                self.known = dict(self.frequent)
                new = list(set(words).difference(self.known))
            self.known.update(zip(new, _lengths(self.tokenizer, [" " + x for x in new])))
        return len(self.tokenizer.encode(first, add_special_tokens=False).ids) + sum(map(self.known.__getitem__, words))


def count_tokens(text: Column, tokenizer_json: str) -> Column:
    """Tokens of a text without begin, end or padding tokens; null counts as empty and has none.

    ``tokenizer_json`` is the tokenizer's definition itself, not its path, so tasks need no
    file of their own. Texts are encoded whole, however long they are.
    """
    frequent = frequent_words(Tokenizer.from_str(tokenizer_json))

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        counter = TokenCounter(tokenizer_json, frequent)
        for column in texts:
            yield pa.array([counter.count(x) if x else 0 for x in column.to_pylist()], pa.int64())

    return count(text)
