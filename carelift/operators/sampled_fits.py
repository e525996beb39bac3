"""Many small models fitted side by side, one Spark task for each, and applied to all members.

Uplift work needs dozens of models of a few hundred features: one for every fold, arm and
feature count. A single model gains nothing from more than some ten thousand members, so all
are fitted on one sample of bounded size, which every task gets whole. Only fitted models come
back; they score the whole population where it lies.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def log_loss(y: np.ndarray, p: np.ndarray) -> float:
    p = np.clip(p, 1e-12, 1 - 1e-12)
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


@dataclass(frozen=True)
class Inputs:
    """Which columns a model reads: numbers as they are, one indicator for each known category."""

    numeric: tuple[str, ...]
    categories: tuple[tuple[str, str], ...]

    @property
    def slots(self) -> list[str]:
        return [*self.numeric, *(name for name, _ in self.categories)]

    def columns(self) -> list[Column]:
        numbers = [F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)) for c in self.numeric]
        return numbers + [F.coalesce((F.col(f"`{c}`") == v).cast("double"), F.lit(0.0)) for c, v in self.categories]

    def vector(self) -> Column:
        return F.array(*self.columns())

    def places(self, features: Sequence[str]) -> np.ndarray:
        keep = set(features)
        return np.array([i for i, name in enumerate(self.slots) if name in keep], int)


def read_inputs(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> Inputs:
    """The inputs that text columns give with all values in ``rows``, beside the numbers."""
    if not categorical:
        return Inputs(tuple(numeric), ())
    row = rows.agg(*[F.collect_set(F.col(f"`{c}`")).alias(c) for c in categorical]).first()
    return Inputs(tuple(numeric), tuple((c, v) for c in categorical for v in sorted(row[c])))


@dataclass
class Scaling:
    """What is taken off every input, and what the rest is divided by."""

    mean: np.ndarray
    scale: np.ndarray

    def at(self, places: np.ndarray) -> "Scaling":
        return Scaling(self.mean[places], self.scale[places])


@dataclass
class Sample:
    """Inputs ``x`` and further columns of the sampled members."""

    inputs: Inputs
    x: np.ndarray
    columns: dict[str, np.ndarray]

    def scaling(self, rows: np.ndarray) -> Scaling:
        """Means and population deviations of the numbers in some rows; indicators stay as they are."""
        numbers = self.x[rows][:, : len(self.inputs.numeric)]
        scale, text = numbers.std(axis=0), len(self.inputs.categories)
        return Scaling(np.append(numbers.mean(axis=0), np.zeros(text)), np.append(np.where(scale == 0, 1, scale), np.ones(text)))


def draw_sample(vectors: DataFrame, inputs: Inputs, more: Sequence[str], key: str = "member_id", max_rows: int = C.FIT_SAMPLE) -> Sample:
    """At most ``max_rows`` members in the order of a hash of their key, so reruns draw the same. ``x`` has their inputs."""
    # The last member is found by keys alone, so that only the sample's inputs move.
    at = F.struct(F.xxhash64(key).alias("hash"), F.col(key).alias("key"))
    last = vectors.select(at.alias("at")).orderBy("at").limit(max_rows).agg(F.max("at").alias("at")).first().at
    rows = vectors if last is None else vectors.where(at <= F.struct(F.lit(last["hash"]).alias("hash"), F.lit(last["key"]).alias("key")))
    table = rows.orderBy(F.xxhash64(key), key).limit(max_rows).select("x", *more).toArrow()
    x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), len(inputs.slots))
    return Sample(inputs, x, {c: table[c].to_numpy(zero_copy_only=False) for c in more})


# ---- models -------------------------------------------------------------------------------

@dataclass
class Boosted:
    """Boosted trees that ask one question at each depth; leaf numbers are the answers' bits."""

    start: float
    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    gain: np.ndarray
    losses: list[tuple[float, float]] = field(default_factory=list)

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves):
            total += leaves[(x[:, columns] > limits) @ (1 << np.arange(len(columns)))]
        return sigmoid(total)

    def swapped(self, x: np.ndarray, donor: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Log odds of each row as it is, and with one feature at a time taken from its donor.

        ``owner`` has the number of each input's feature, counted from 1. A tree is read again
        only for the features that it asks about.
        """
        change = np.zeros((len(x), owner.max(initial=0) + 1))
        total = np.full(len(x), self.start)
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves):
            powers = 1 << np.arange(len(columns))
            own = (x[:, columns] > limits) * powers
            other = (donor[:, columns] > limits) * powers - own
            at, features = own.sum(axis=1), owner[columns]
            total += leaves[at]
            for f in set(features.tolist()):
                change[:, f] += leaves[at + other[:, features == f].sum(axis=1)] - leaves[at]
        # Sums that differ only by the order of their terms are equal.
        return np.round(total[:, None] + change, 9)


def fit_trees(x: np.ndarray, y: np.ndarray, settings: C.BoostSettings, seed: int, x_valid: np.ndarray | None = None, y_valid: np.ndarray | None = None) -> Boosted:
    """Log-loss boosting with an L2 penalty on leaves.

    With validation rows and a patience, stop after that many rounds without gain and keep the
    trees up to the best round. ``losses`` has each round's training and validation log loss.
    """
    rng = np.random.default_rng(seed)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, settings.max_bins + 1)[1:-1])) for c in x.T]
    edges = [e[e < c.max()] if len(c) else e for e, c in zip(edges, x.T)]
    width = np.array([len(e) + 1 for e in edges])
    used = np.flatnonzero(width > 1)
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    gain = np.zeros(x.shape[1])
    if not len(used):
        return Boosted(start, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), gain)
    offset = np.append(0, np.cumsum(width[used]))
    bins = np.column_stack([np.searchsorted(edges[c], x[:, c], "left") for c in used]) + offset[:-1]
    # Most inputs are mostly zero. Each column's commonest bin isn't summed up but follows from the others.
    counts = np.bincount(bins.ravel(), minlength=offset[-1])
    common = np.array([a + counts[a:b].argmax() for a, b in zip(offset[:-1], offset[1:])])
    row, column = np.nonzero(bins != common)
    cell, bins = bins[row, column], np.asfortranarray(bins)
    length = np.bincount(row, minlength=len(y))
    first = length.cumsum() - length
    owner, place = np.repeat(np.arange(len(used)), width[used]), np.arange(offset[-1]) - np.repeat(offset[:-1], width[used])
    last = place == width[used][owner] - 1

    def bin_sums(rows: np.ndarray, leaf: np.ndarray, leaves: int, values: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The sums of each value over ``rows`` by leaf and bin."""
        n = length[rows]
        cells = cell[np.arange(n.sum()) + np.repeat(first[rows] - n.cumsum() + n, n)] + np.repeat(leaf[rows] * offset[-1], n)
        found = []
        for v in values:
            s = np.bincount(cells, np.repeat(v[rows], n), leaves * offset[-1]).reshape(leaves, -1)
            s[:, common] = np.bincount(leaf[rows], v[rows], leaves)[:, None] - np.add.reduceat(s, offset[:-1], axis=1)
            found.append(s)
        return found

    score, held = np.full(len(y), start), None if x_valid is None else np.full(len(x_valid), start)
    trees, losses, best = [], [], (np.inf, 0)
    for r in range(settings.n_trees):
        p = sigmoid(score)
        drawn = rng.random(len(y)) < settings.subsample if settings.subsample < 1 else 1
        barred = rng.random(len(used)) >= settings.feature_subset
        barred = (barred & ~barred.all())[owner] | last
        # In whole steps of 2^-36, sums are exact in any order.
        g, h = (np.rint(v * drawn * 2.0**36) / 2.0**36 for v in (p - y, p * (1 - p)))
        leaf, splits = np.zeros(len(y), int), []
        binned = bin_sums(np.arange(len(y)), leaf, 1, (g, h))
        for depth in range(settings.depth):
            sums = []
            for v, s in zip((g, h), binned):
                total = np.bincount(leaf, v, 1 << depth)[:, None]
                s = s.cumsum(axis=1)
                below = np.column_stack((np.zeros(1 << depth), s[:, offset[1:-1] - 1]))
                sums.append((s - below[:, owner], total))
            (gl, gt), (hl, ht) = sums
            fit = (gl**2 / (hl + settings.l2) + (gt - gl) ** 2 / (ht - hl + settings.l2)).sum(axis=0)
            fit[barred] = -np.inf
            cut = int(fit.argmax())
            column = used[owner[cut]]
            gain[column] += max(0.0, fit[cut] - (gt**2 / (ht + settings.l2)).sum())
            splits.append((column, edges[column][place[cut]]))
            above = bins[:, owner[cut]] > cut
            if depth + 1 < settings.depth:
                # Only the smaller half of each leaf is summed up; the other half is the rest.
                fewer = 2 * np.bincount(leaf, above, 1 << depth) <= np.bincount(leaf, minlength=1 << depth)
                halves = bin_sums(np.flatnonzero(above == fewer[leaf]), leaf, 1 << depth, (g, h))
                binned = [np.concatenate((np.where(fewer[:, None], s - half, half), np.where(fewer[:, None], half, s - half))) for s, half in zip(binned, halves)]
            leaf += above.astype(int) << depth
        columns, limits = np.array([c for c, _ in splits]), np.array([v for _, v in splits])
        size = 1 << settings.depth
        leaves = -settings.learning_rate * np.bincount(leaf, g, size) / (np.bincount(leaf, h, size) + settings.l2)
        trees.append((columns, limits, leaves))
        powers = 1 << np.arange(settings.depth)
        score += leaves[(x[:, columns] > limits) @ powers]
        if held is not None:
            held += leaves[(x_valid[:, columns] > limits) @ powers]
            losses.append((log_loss(y, sigmoid(score)), log_loss(y_valid, sigmoid(held))))
            if losses[-1][1] < best[0]:
                best = (losses[-1][1], r + 1)
            if settings.patience and r + 1 - best[1] >= settings.patience:
                break
    if held is not None and len(held):
        trees = trees[: best[1]]
    return Boosted(start, *(np.array(v) for v in zip(*trees)), gain, losses)


@dataclass
class TwoHeads:
    """A network with a shared trunk of two layers and one output for each arm."""

    scaling: Scaling
    weights: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(_forward(self.weights, (x - self.scaling.mean) / self.scaling.scale, None)[-1])


def _forward(w: list[np.ndarray], x: np.ndarray, drop: list[np.ndarray] | None) -> list[np.ndarray]:
    a = np.maximum(x @ w[0] + w[1], 0) * (drop[0] if drop else 1)
    b = np.maximum(a @ w[2] + w[3], 0) * (drop[1] if drop else 1)
    return [x, a, b, b @ w[4] + w[5]]


def head_gradients(w: list[np.ndarray], x: np.ndarray, y: np.ndarray, arm: np.ndarray, weight: np.ndarray, drop: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """Gradients of the mean weighted log loss, where a member counts only at the head of its own arm."""
    x, a, b, z = _forward(w, x, drop)
    out = np.zeros_like(z)
    at = np.arange(len(y)), arm
    out[at] = weight * (sigmoid(z[at]) - y) / len(y)
    db = out @ w[4].T * (b > 0) * (drop[1] if drop else 1)
    da = db @ w[2].T * (a > 0) * (drop[0] if drop else 1)
    return [x.T @ da, da.sum(axis=0), a.T @ db, db.sum(axis=0), b.T @ out, out.sum(axis=0)]


@dataclass
class Training:
    """The network's weights with the running means of their slopes and squared slopes (AdamW)."""

    weights: list[np.ndarray]
    first: list[np.ndarray]
    second: list[np.ndarray]
    steps: int = 0

    @staticmethod
    def start(inputs: int, hidden: int, rng: np.random.Generator) -> "Training":
        sizes = ((inputs, hidden), (0, hidden), (hidden, hidden), (0, hidden), (hidden, 2), (0, 2))
        weights = [rng.normal(0, np.sqrt(2 / max(a, 1)), (a, b)) if a else np.zeros(b) for a, b in sizes]
        return Training(weights, [np.zeros_like(v) for v in weights], [np.zeros_like(v) for v in weights])

    def epoch(self, x: np.ndarray, y: np.ndarray, arm: np.ndarray, weight: np.ndarray, settings: C.NetworkSettings, rng: np.random.Generator) -> None:
        """Go through the rows once in minibatches of random order, with dropout."""
        order = rng.permutation(len(y))
        for at in range(0, len(order), settings.batch_size):
            rows = order[at : at + settings.batch_size]
            drop = [(rng.random((len(rows), settings.hidden)) >= settings.dropout) / (1 - settings.dropout) for _ in range(2)]
            slopes = head_gradients(self.weights, x[rows], y[rows], arm[rows], weight[rows], drop)
            shrink = min(1.0, settings.max_grad_norm / (np.sqrt(sum((s * s).sum() for s in slopes)) + 1e-12))
            self.steps += 1
            for i, s in enumerate(slopes):
                self.first[i] = 0.9 * self.first[i] + 0.1 * s * shrink
                self.second[i] = 0.999 * self.second[i] + 0.001 * (s * shrink) ** 2
                step = self.first[i] / (1 - 0.9**self.steps) / (np.sqrt(self.second[i] / (1 - 0.999**self.steps)) + 1e-8)
                self.weights[i] = self.weights[i] - settings.learning_rate * (step + settings.weight_decay * self.weights[i])


def network_losses(w: list[np.ndarray], x: np.ndarray, y: np.ndarray, arm: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Each member's weighted log loss at the head of its own arm."""
    z = _forward(w, x, None)[-1][np.arange(len(y)), arm]
    return weight * np.logaddexp(0, np.where(y == 1, -z, z))


def fit_two_heads(x: np.ndarray, y: np.ndarray, arm: np.ndarray, scaling: Scaling, settings: C.NetworkSettings, seed: int) -> TwoHeads:
    """Train on all but a validation share of each arm and outcome; keep the epoch with the least loss there."""
    rng = np.random.default_rng(seed)
    x, back = (x - scaling.mean) / scaling.scale, np.zeros(len(y), bool)
    for stratum in np.unique(2 * y + arm):
        rows = rng.permutation(np.flatnonzero(2 * y + arm == stratum))
        back[rows[: round(settings.validation_share * len(rows))]] = True
    fitted = ~back
    weight = np.where(y == 1, (fitted & (y == 0)).sum() / max((fitted & (y == 1)).sum(), 1), 1.0)
    state, best, idle = Training.start(x.shape[1], settings.hidden, rng), np.inf, 0
    kept = state.weights
    for _ in range(settings.epochs):
        state.epoch(x[fitted], y[fitted], arm[fitted], weight[fitted], settings, rng)
        loss = network_losses(state.weights, x[back], y[back], arm[back], weight[back]).mean() if back.any() else 0.0
        if loss < best:
            best, kept, idle = loss, list(state.weights), 0
        elif (idle := idle + 1) >= settings.patience:
            break
    return TwoHeads(scaling, kept)


# ---- running them on Spark ----------------------------------------------------------------

def run_each(spark: SparkSession, work: Callable[[object, object], object], shared: object, jobs: Sequence[object]) -> list[object]:
    """``work(shared, job)`` for every job in a task of its own; results come back in order."""
    if not jobs:
        return []
    data = spark.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"job": [i], "result": [pickle.dumps(work(data.value, jobs[i]))]})

    rows = spark.range(0, len(jobs), 1, len(jobs)).mapInArrow(run, "job long, result binary").collect()
    data.unpersist()
    return [pickle.loads(r.result) for r in sorted(rows, key=lambda r: r.job)]


def predict(vector: Column, models: dict[int, list[tuple[np.ndarray, object]]], group: Column) -> Column:
    """All outputs, one after the other, of the models of each row's group for an array of all inputs.

    A model comes with the places of its inputs in the array; one with two heads gives two.
    """

    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        own = groups.to_numpy(zero_copy_only=False)
        out = None
        for g in np.unique(own):
            rows = np.flatnonzero(own == g)
            found = np.column_stack([m.predict(x[np.ix_(rows, places)]) for places, m in models[int(g)]])
            out = np.zeros((len(own), found.shape[1])) if out is None else out
            out[rows] = found
        return pa.array([] if out is None else list(out), pa.list_(pa.float64()))

    return apply(vector, group.cast("int"))
