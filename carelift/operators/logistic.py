"""Class-balanced L2 logistic regression over all members, by Newton's method.

Spark sums up slopes and curvatures over the members where they lie; the driver solves for the
next weights, a handful of rounds for a model.

Numeric inputs are z-scored with means and deviations of the rows that a model is fitted on;
indicators of text values stay 0 or 1. A fitted model is a handful of numbers and scores members
in one pass with all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..session import cut_lineage
from .sampled_fits import Inputs, Scaling, sigmoid

def scalings(vectors: DataFrame, inputs: Inputs, fold: str | None = None) -> dict[object, Scaling]:
    """Means and population deviations outside each value of ``fold``, or of all rows under None, in one pass over ``x``.

    Indicators, and numbers that are the same in all rows, keep their scale.
    """
    group = F.lit(None).cast("int") if fold is None else F.col(fold)
    summary = Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s")
    parts = [(r.part, r.s["count"], r.s.mean.toArray(), r.s.variance.toArray()) for r in vectors.select(group.alias("part"), array_to_vector("x").alias("v")).groupBy("part").agg(summary).collect()]
    found, text = {}, len(inputs.categories)
    for held in [None] if fold is None else [p[0] for p in parts]:
        own = [p for p in parts if fold is None or p[0] != held]
        n = max(sum(count for _, count, _, _ in own), 1)
        mean = sum(count / n * m for _, count, m, _ in own)
        scale = np.sqrt(sum((count - 1) / n * v + count / n * (m - mean) ** 2 for _, count, m, v in own))
        still = scale <= 1e-9 * np.maximum(1, np.abs(mean))
        mean, scale = mean + np.zeros(len(inputs.slots)), np.where(still, 1.0, scale)
        mean[len(mean) - text :], scale[len(scale) - text :] = 0, 1
        found[held] = Scaling(mean, scale)
    return found


@dataclass
class Linear:
    """A fitted model: log odds are linear in the scaled inputs."""

    scaling: Scaling
    weights: np.ndarray
    offset: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid((x - self.scaling.mean) / self.scaling.scale @ self.weights + self.offset)


@dataclass(frozen=True)
class Task:
    """A model of the column ``label`` with the inputs at ``places`` of ``x``, on the rows outside ``held``, a column and its value.

    With ``arm``, only members of that arm count.
    """

    label: str
    places: np.ndarray
    scaling: Scaling
    settings: C.LogisticSettings
    held: tuple[str, int] | None = None
    arm: int | None = None

    def rows(self, columns: Mapping[str, np.ndarray]) -> np.ndarray:
        seen = np.ones(len(columns[self.label]), bool) if self.held is None else columns[self.held[0]] != self.held[1]
        return np.flatnonzero(seen if self.arm is None else seen & (columns["outreach"] == self.arm))


@dataclass
class Newton:
    """Where the fit of one model stands: its weights ``b``, and the ``step`` that is tried next."""

    task: Task
    class_weights: tuple[float, float]
    b: np.ndarray
    step: np.ndarray
    loss: float = np.inf
    rounds: int = 0
    done: bool = False

    def sums(self, x: np.ndarray, columns: Mapping[str, np.ndarray], places: np.ndarray) -> np.ndarray:
        """The weighted loss of some rows at the tried weights, its slope and its curvature."""
        own, rows, b = self.task.scaling, self.task.rows(columns), self.b - self.step
        z = np.column_stack(((x[np.ix_(rows, places)] - own.mean) / own.scale, np.ones(len(rows))))
        y = columns[self.task.label][rows]
        odds, weight = z @ b, np.where(y == 1, self.class_weights[1], self.class_weights[0])
        p = sigmoid(odds)
        loss = (weight * np.logaddexp(0, np.where(y == 1, -odds, odds))).sum()
        return np.concatenate(([loss], z.T @ (weight * (p - y)), ((z * (weight * p * (1 - p))[:, None]).T @ z).ravel()))

    def take(self, total: np.ndarray) -> None:
        """Go on with the sums over all rows: accept the tried weights, or try a shorter step if the loss has grown."""
        size, settings, b = len(self.b), self.task.settings, self.b - self.step
        ridge, total = np.append(np.ones(size - 1), 0.0), settings.C * total
        loss = total[0] + (ridge * b * b).sum() / 2
        if loss > self.loss + 1e-9 * abs(self.loss) and np.abs(self.step).max() > settings.tol:
            self.step = self.step / 4
            return
        self.b, self.loss = b, loss
        if self.rounds and np.abs(self.step).max() < settings.tol or self.rounds >= settings.max_iter:
            self.step, self.done = np.zeros(size), True
            return
        self.step = np.linalg.solve(total[size + 1 :].reshape(size, size) + np.diag(ridge + 1e-9), total[1 : size + 1] + ridge * b)
        self.rounds += 1


def _add(part: pa.Table) -> pa.Table:
    """The sum of all tasks' arrays for one model."""
    values = part.sort_by("part")["value"].combine_chunks()
    return pa.table({"model": part["model"][:1], "value": pa.array([values.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1).sum(axis=0)], pa.list_(pa.float64()))})


def fit_logistics(vectors: DataFrame, tasks: Sequence[Task]) -> list[Linear]:
    """For each task, minimise C times the weighted log loss plus half the squared norm over all its rows.

    All models take their steps together, so members are read once a round, however many models there are.
    Balanced weights give both classes the same total. Rows of one class only give a model without inputs
    that counts half a row more on either side.
    """
    if not tasks:
        return []
    names = sorted({"outreach", *(t.label for t in tasks), *(t.held[0] for t in tasks if t.held)})
    used = np.unique(np.concatenate([t.places for t in tasks])).astype(int)
    inputs = F.array(*[F.get("x", F.lit(int(i))) for i in used]).cast("array<double>")
    data = cut_lineage(vectors.select(*[F.col(c).cast("int").alias(c) for c in names], inputs.alias("x")))
    counts = data.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).toPandas()
    columns, n = {c: counts[c].to_numpy() for c in names}, counts["n"].to_numpy()
    fits: dict[int, Newton] = {}
    found: list[Linear | None] = [None] * len(tasks)
    for i, task in enumerate(tasks):
        rows = task.rows(columns)
        n1 = int(n[rows][columns[task.label][rows] == 1].sum())
        n0 = int(n[rows].sum()) - n1
        if n0 and n1:
            weights = ((n0 + n1) / (2 * n0), (n0 + n1) / (2 * n1)) if task.settings.balanced else (1.0, 1.0)
            fits[i] = Newton(task, weights, np.zeros(len(task.places) + 1), np.zeros(len(task.places) + 1))
        else:
            found[i] = Linear(task.scaling, np.zeros(len(task.places)), float(np.log((n1 + 0.5) / (n0 + 0.5))))
    while open_ := {i: fit for i, fit in fits.items() if not fit.done}:
        shared = vectors.sparkSession.sparkContext.broadcast({i: (fit, np.searchsorted(used, fit.task.places)) for i, fit in open_.items()})

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {i: np.zeros(1 + len(fit.b) + len(fit.b) ** 2) for i, (fit, _) in shared.value.items()}
            for batch in batches:
                x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                own = {c: batch[c].to_numpy(zero_copy_only=False) for c in names}
                for i, (fit, places) in shared.value.items():
                    total[i] += fit.sums(x, own, places)
            part = TaskContext.get().partitionId()
            for i, value in total.items():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([part]), pa.array([value], pa.list_(pa.float64()))], ["model", "part", "value"])

        sums = data.mapInArrow(work, "model long, part long, value array<double>").groupBy("model").applyInArrow(_add, "model long, value array<double>").toArrow()
        for i, value in zip(sums["model"].to_pylist(), sums["value"]):
            open_[i].take(value.values.to_numpy(zero_copy_only=False))
        shared.unpersist()
    for i, fit in fits.items():
        found[i] = Linear(fit.task.scaling, fit.b[:-1], float(fit.b[-1]))
    return found
