"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. How well a line fits either label depends on its own spelling and
on that of the lines beside it; a label also depends on the label before. All sums over label
sequences are running products of 2 x 2 matrices, computed for all lines of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents are scored in pieces of about this many bytes.
PIECE = 8 << 20

#: Classes of bytes: white space, small letters with all non-ASCII bytes, capitals, digits, sentence marks, other signs.
SPACE, SMALL, CAPITAL, DIGIT, MARK, SIGN = range(6)
CLASSES = np.full(256, SIGN, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = SPACE
CLASSES[97:123] = SMALL
CLASSES[128:] = SMALL
CLASSES[65:91] = CAPITAL
CLASSES[48:58] = DIGIT
CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = MARK


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, each line's length in bytes, and the number of its first line for each text.

    The features are shares of byte classes, word length, words that end in a sign, words
    that are a lone sign, sentence marks at the line's end and the line's length. Then follow
    those of the line before and the line after, with zeros beyond the ends of the text.
    """
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.append(0, ends[:-1] + 1)
    first = np.append(0, np.cumsum([t.count(b"\n") + 1 for t in texts[:-1]])).astype(np.int64)
    kind = CLASSES[raw]
    # Each line's slice holds its line feed, so none is empty; it counts as white space.
    total = lambda flags: np.add.reduceat(flags.astype(np.int32), starts).astype(np.float64)
    blank = kind == SPACE
    before, after = np.append(True, blank[:-1]), np.append(blank[1:], True)
    words = np.maximum(total(~blank & before), 1)
    size = (ends - starts).astype(np.float64)
    inked = np.maximum(total(~blank), 1)
    sign = kind == SIGN
    own = np.column_stack((
        *(total(kind == k) / inked for k in (CAPITAL, DIGIT, MARK, SIGN)),
        np.minimum(inked / words, 30) / 10,
        total(sign & after & ~before) / words,
        total(sign & after & before) / words,
        total((kind == CAPITAL) & before) / words,
        (kind[np.maximum(ends - 1, 0)] == MARK) & (size > 0),
        np.log1p(size) / 5,
        size == 0,
    ))
    inner_start, inner_end = np.ones(len(own), bool), np.ones(len(own), bool)
    inner_start[first] = False
    inner_end[np.append(first[1:], len(own)) - 1] = False
    previous, following = np.roll(own, 1, axis=0) * inner_start[:, None], np.roll(own, -1, axis=0) * inner_end[:, None]
    return np.column_stack((own, previous, following, np.ones(len(own)))), size, first


def _running_products(m: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Product of the 2 x 2 matrices of each chain up to each place in it, scaled to a largest entry of 1."""
    m, step = m.copy(), 1
    while (late := np.flatnonzero(place >= step)).size:
        x, y = m[:, late - step], m[:, late]
        both = np.stack((x[0] * y[0] + x[1] * y[2], x[0] * y[1] + x[1] * y[3], x[2] * y[0] + x[3] * y[2], x[2] * y[1] + x[3] * y[3]))
        m[:, late] = both / both.max(axis=0)
        step *= 2
    return m


@dataclass(frozen=True)
class LineModel:
    """``weights`` make a line's log odds of being good, ``steps`` are log weights of label pairs (bad, good)."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and of each label pair with the line before."""
        n = len(x)
        length = np.diff(np.append(first, n))
        place = np.arange(n) - np.repeat(first, length)
        odds = np.clip(x @ self.weights, -30, 30) / 2
        fit = np.exp(np.stack((-odds, odds)))
        fit /= fit.max(axis=0)
        step = np.exp(self.steps)
        m = np.stack((step[0] * fit[0], step[1] * fit[1], step[2] * fit[0], step[3] * fit[1]))
        m[:, first] = np.stack((fit[0], fit[1], fit[0], fit[1]))[:, first]
        ahead = _running_products(m, place)[:2]
        # The same from the other end, over the transposed matrices that follow each line.
        back = m[:, ::-1][[0, 2, 1, 3]]
        done = _running_products(back, (np.repeat(length, length) - 1 - place)[::-1])[:, ::-1]
        behind = np.ones((2, n))
        inner = np.flatnonzero(place[1:] > 0)
        behind[:, inner] = np.stack((done[0] + done[2], done[1] + done[3]))[:, inner + 1]
        good = ahead * behind
        good = good[1] / good.sum(axis=0)
        pair = np.zeros((4, n))
        late = inner + 1
        pair[:, late] = ahead[[0, 0, 1, 1]][:, inner] * m[:, late] * behind[[0, 1, 0, 1]][:, late]
        pair[:, late] /= pair[:, late].sum(axis=0)
        return good, pair

    def raw_scores(self, x: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of each text's length-weighted mean of its lines' probabilities."""
        good, _ = self.marginals(x, first)
        weight = size + 1
        mean = np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.raw_scores(*line_features(texts)) + self.offset)))


def fit_lines(texts: list[bytes], good: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> LineModel:
    """Fit the chain by gradient ascent and then map its scores to probabilities.

    Every line takes its document's label. Each document counts alike, however long it is.
    """
    if not len(texts) or good.all() or not good.any():
        share = float(np.mean(good)) if len(texts) else 0.5
        return LineModel(np.zeros(34), np.zeros(4), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    x, size, first = line_features(texts)
    length = np.diff(np.append(first, len(x)))
    label, weight = np.repeat(good, length).astype(float), np.repeat(1 / length, length) / len(texts)
    late = np.ones(len(x), bool)
    late[first] = False
    held = np.zeros((4, len(x)))
    held[(2 * np.roll(label, 1) + label).astype(int), np.arange(len(x))] = late
    theta, speed, force = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for r in range(1, rounds + 1):
        p, pair = LineModel(theta[:-4], theta[-4:]).marginals(x, first)
        slope = np.append(((label - p) * weight) @ x, (held - pair) @ weight) - penalty * theta
        speed, force = 0.9 * speed + 0.1 * slope, 0.99 * force + 0.01 * slope**2
        theta = theta + 0.1 * (speed / (1 - 0.9**r)) / (np.sqrt(force / (1 - 0.99**r)) + 1e-8)
    model = LineModel(theta[:-4], theta[-4:])
    z = np.column_stack((model.raw_scores(x, size, first), np.ones(len(texts))))
    ab = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-z @ ab))
        ab += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(2), z.T @ (good - p) - 1e-2 * ab)
    return LineModel(model.weights, model.steps, float(ab[0]), float(ab[1]))


def held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id as text; its label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> LineModel:
    """Fit on at most ``max_docs`` labelled documents, drawn by a hash of their id.

    Rows without a label of 0 or 1 are left out; of repeated ids the smallest label counts.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality"))
    table = rows.orderBy("doc_id").toArrow()
    texts = [x or b"" for x in table["text"].cast(pa.large_binary()).to_pylist()]
    return fit_lines(texts, table["quality"].to_numpy().astype(bool))


def quality_score(text: Column, model: LineModel) -> Column:
    """The probability that a text is good, from 0 to 1; null is scored as an empty text."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        def pieces() -> Iterator[np.ndarray]:
            held, size = [], 0
            for text in column.cast(pa.large_binary()).to_pylist():
                held.append(text or b"")
                size += len(held[-1])
                if size >= PIECE:
                    yield model.score(held)
                    held, size = [], 0
            if held:
                yield model.score(held)

        return pa.array(np.concatenate([*pieces(), np.empty(0)]), pa.float64())

    return score(text)
