"""Model inputs, preprocessing and the uplift learners.

Logistic models and single networks are fitted on all members (see ``logistic`` and
``shared_trunk``), trees and the many networks of a cross-fit side by side on a bounded sample
(see ``sampled_fits``). All are applied to every member.

Sign convention: tau = p0 - p1, churn probability without contact minus churn
probability with contact, so a positive tau means contact helps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from .. import config as C
from ..session import cut_lineage
from .logistic import Linear, Task, fit_logistics, scalings
from .sampled_fits import Inputs, Sample, draw_sample, fit_trees, fit_two_heads, predict, read_inputs, run_each
from .shared_trunk import fit_shared_trunk

KEY = "member_id"
LABELS = ("churn", "outreach")
FEATURES = "features"


# ---- model frame --------------------------------------------------------------------------

@dataclass(frozen=True)
class ModelFrame:
    """Key, labels and model features; ``numeric`` and ``categorical`` list the feature columns in order."""

    df: DataFrame
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def features(self) -> list[str]:
        order = set(self.numeric) | set(self.categorical)
        return [c for c in self.df.columns if c in order]

    def restrict(self, keep: Sequence[str]) -> "ModelFrame":
        keep = list(keep)
        base = [c for c in self.df.columns if c not in self.numeric and c not in self.categorical]
        return ModelFrame(self.df.select(*[F.col(f"`{c}`") for c in base + keep]),
                          tuple(c for c in keep if c in self.numeric),
                          tuple(c for c in keep if c in self.categorical))


def model_frame(features: DataFrame, key: str = KEY, labels: Sequence[str] = LABELS) -> ModelFrame:
    """Drop key, labels and date/time columns from the features; flags to int; fill 'NA' or 0.

    Text columns become categorical features; every other kept column is numeric (double).
    """
    numeric, categorical, cols = [], [], []
    for f in features.schema.fields:
        name, t = f.name, f.dataType
        if name == key or name in labels:
            cols.append(F.col(f"`{name}`"))
            continue
        if isinstance(t, (DateType, TimestampType, TimestampNTZType)):
            continue
        if isinstance(t, StringType):
            cols.append(F.coalesce(F.col(f"`{name}`"), F.lit("NA")).alias(name))
            categorical.append(name)
        elif isinstance(t, (BooleanType, NumericType)):
            cols.append(F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0)).alias(name))
            numeric.append(name)
    return ModelFrame(features.select(*cols), tuple(numeric), tuple(categorical))


def select_top_features(mf: ModelFrame, ranked: Sequence[str], k: int) -> tuple[ModelFrame, int]:
    """The ``k`` best-ranked features present in the frame, topped up in column order; and how many."""
    present = mf.features
    chosen = [f for f in ranked if f in present][:k]
    if len(chosen) < k:
        chosen += [f for f in present if f not in chosen][:k - len(chosen)]
    return mf.restrict(chosen), len(chosen)


def align_features(scoring: DataFrame, train: ModelFrame, key: str = KEY) -> tuple[DataFrame, dict]:
    """Scoring rows with the training feature columns in training order.

    A missing numeric column is 0 and a missing text column 'NA'; extra columns are
    dropped. Returns the aligned frame and a report of missing, extra and moved columns.
    """
    have = set(scoring.columns)
    cols = [F.col(key)]
    missing = []
    for c in train.features:
        if c in have:
            src = F.col(f"`{c}`")
            cols.append(F.coalesce(src.cast("string"), F.lit("NA")).alias(c) if c in train.categorical
                        else F.coalesce(src.cast("double"), F.lit(0.0)).alias(c))
        else:
            missing.append(c)
            cols.append(F.lit("NA").alias(c) if c in train.categorical else F.lit(0.0).alias(c))
    extra = [c for c in scoring.columns if c not in set(train.features) and c != key]
    shared = [c for c in train.features if c in have]
    moved = [c for c, other in zip(shared, [c for c in scoring.columns if c in set(shared)]) if c != other]
    return scoring.select(*cols), {"missing": missing, "extra": extra, "moved": moved, "n_features": len(train.features)}


# ---- preprocessing ------------------------------------------------------------------------

@dataclass
class Encoder:
    """Z-scores numeric features and one-hot codes categorical ones, as fitted on training rows.

    The category lists come from a distributed StringIndexer fit; the indicators are sparse.

    Means and population deviations come from one aggregate; a constant column is
    scaled by 1. Categories unseen in training code as all zeros.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    means: dict
    stds: dict
    indexer: PipelineModel | None
    scale: bool = True

    def slot_features(self) -> list[str]:
        """The feature each slot of the assembled vector comes from."""
        slots = list(self.numeric)
        if self.indexer is not None:
            labels = self.indexer.stages[0].labelsArray
            for c, labs in zip(self.categorical, labels):
                slots += [c] * len(labs)
        return slots

    def transform(self, df: DataFrame, out: str = FEATURES) -> DataFrame:
        zs = []
        for c in self.numeric:
            x = F.col(f"`{c}`").cast("double")
            zs.append(((x - F.lit(self.means[c])) / F.lit(self.stds[c])).alias(f"__z_{c}") if self.scale
                      else x.alias(f"__z_{c}"))
        inputs = [f"__z_{c}" for c in self.numeric]
        staged = df.select("*", *zs)
        if self.indexer is None:
            return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep").transform(staged).drop(*inputs)
        # One sparse indicator vector for each feature, however many categories it has; one unseen in training sets none.
        coded = self.indexer.transform(staged)
        own = [c for c in coded.columns if c.startswith(("__ix_", "__oh_"))]
        vectors = [f"__oh_{c}" for c in self.categorical]
        return VectorAssembler(inputCols=inputs + vectors, outputCol=out, handleInvalid="keep").transform(coded).drop(*inputs, *own)


def fit_encoder(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], scale: bool = True) -> Encoder:
    numeric, categorical = tuple(numeric), tuple(categorical)
    means, stds = {}, {}
    if numeric:
        aggs = []
        for i, c in enumerate(numeric):
            x = F.col(f"`{c}`").cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = train.agg(*aggs).first()
        for i, c in enumerate(numeric):
            means[c] = float(row[f"m{i}"] or 0.0)
            s = row[f"s{i}"]
            stds[c] = float(s) if s is not None and s > 0 else 1.0
    indexer = None
    if categorical:
        stages = [StringIndexer(inputCols=list(categorical), outputCols=[f"__ix_{c}" for c in categorical],
                                handleInvalid="keep", stringOrderType="alphabetAsc"),
                  OneHotEncoder(inputCols=[f"__ix_{c}" for c in categorical], outputCols=[f"__oh_{c}" for c in categorical],
                                handleInvalid="error", dropLast=True)]
        indexer = Pipeline(stages=stages).fit(train)
    return Encoder(numeric, categorical, means, stds, indexer, scale)


# ---- learners -----------------------------------------------------------------------------

@dataclass(frozen=True)
class LearnerSpec:
    """Which learner, with which settings."""

    name: str
    logistic: C.LogisticSettings = C.OUTCOME_LOGISTIC
    boost: C.BoostSettings = C.ARM_BOOST
    network: C.NetworkSettings = C.NetworkSettings()


@dataclass(frozen=True)
class Fit:
    """One model of churn to fit on the sampled members outside ``held``, a column and the value held out.

    Learners of one model per arm have ``arm``.
    """

    places: tuple[int, ...]
    held: tuple[str, object] | None
    spec: LearnerSpec
    arm: int | None = None
    seed: int = C.SEED


def fit_one(sample: Sample, job: Fit) -> object:
    column, places = sample.columns, np.array(job.places, int)
    seen = np.ones(len(sample.x), bool) if job.held is None else column[job.held[0]] != job.held[1]
    rows = np.flatnonzero(seen if job.arm is None else seen & (column["outreach"] == job.arm))
    x, y = sample.x[np.ix_(rows, places)], column["churn"][rows].astype(float)
    if job.spec.name.startswith("B_"):
        return fit_trees(x, y, job.spec.boost, job.seed)
    return fit_two_heads(x, y, column["outreach"][rows].astype(int), sample.scaling(seen).at(places), job.spec.network, job.seed)


def learner_fits(spec: LearnerSpec, places: Sequence[int], held: tuple[str, object] | None, seed: int) -> list[Fit]:
    """One fit for each arm, or a single one for the network, whose two heads are the arms."""
    arms = (None,) if spec.name.startswith("C_") else (0, 1)
    return [Fit(tuple(map(int, places)), held, spec, arm, seed) for arm in arms]


@dataclass
class ArmModels:
    """Fitted churn models: one for each arm, or one network with a head for each."""

    inputs: Inputs
    models: list

    def predict(self, target: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
        """Churn without and with contact, p0 and p1, and their difference tau."""
        places = np.arange(len(self.inputs.slots))
        scored = target.select(*keep, predict(self.inputs.vector(), {0: [(places, m) for m in self.models]}, F.lit(0)).alias("__p"))
        return scored.select(*keep, F.col("__p")[0].alias("p0"), F.col("__p")[1].alias("p1"), (F.col("__p")[0] - F.col("__p")[1]).alias("tau"))

    def explain(self, target: DataFrame, everyone: DataFrame) -> DataFrame:
        """Each target row's log odds of churn in parts, for logistic models: one row for every feature.

        ``effect_p0`` and ``effect_p1`` are the feature's term in the model of either arm less the term's
        mean over ``everyone``. The feature '(average)' holds what all rows share: offset and means.
        """
        slots, columns = self.inputs.slots, self.inputs.columns()
        features = list(dict.fromkeys(slots))

        def terms(model: Linear) -> list[Column]:
            slopes = model.weights / model.scaling.scale
            parts = [(column - float(mean)) * float(slope) for column, mean, slope in zip(columns, model.scaling.mean, slopes)]
            return [reduce(add, [part for slot, part in zip(slots, parts) if slot == feature]) for feature in features]

        arms = [terms(model) for model in self.models]
        row = everyone.agg(*[F.coalesce(F.avg(term), F.lit(0.0)) for arm in arms for term in arm], F.count(F.lit(1))).first()
        means = [row[: len(features)], row[len(features) : -1]]
        rows = [F.struct(F.lit(name).alias("feature"), *[(arms[a][i] - means[a][i]).alias(f"effect_p{a}") for a in (0, 1)]) for i, name in enumerate(features)]
        shared = [F.lit(float(model.offset + sum(mean))).alias(f"effect_p{a}") for a, (model, mean) in enumerate(zip(self.models, means))]
        return target.select(KEY, F.inline(F.array(*rows, F.struct(F.lit("(average)").alias("feature"), *shared))))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """arm, input, mean, scale and weight of logistic models; the offset has no mean and scale."""
        names = [*self.inputs.numeric, *(f"{name}={value}" for name, value in self.inputs.categories)]
        rows = [(arm, name, float(m), float(s), float(w)) for arm, model in enumerate(self.models) for name, m, s, w in zip(names, model.scaling.mean, model.scaling.scale, model.weights)]
        return spark.createDataFrame([*rows, *((arm, "offset", None, None, float(m.offset)) for arm, m in enumerate(self.models))], "arm int, input string, mean double, scale double, weight double")


def fit_arms(train: ModelFrame, spec: LearnerSpec, seed: int = C.SEED) -> ArmModels:
    """Fit churn models for both arms on ``train``."""
    inputs = read_inputs(train.df, train.numeric, train.categorical)
    places = np.arange(len(inputs.slots))
    vectors = cut_lineage(train.df.select(KEY, *LABELS, inputs.vector().alias("x")))
    if spec.name.startswith("A_"):
        scaling = scalings(vectors, inputs)[None]
        return ArmModels(inputs, fit_logistics(vectors, [Task("churn", places, scaling, spec.logistic, arm=arm) for arm in (0, 1)]))
    if spec.name.startswith("C_"):
        return ArmModels(inputs, [fit_shared_trunk(vectors, inputs, spec.network, seed).model])
    return ArmModels(inputs, run_each(vectors.sparkSession, fit_one, draw_sample(vectors, inputs, LABELS), learner_fits(spec, places, None, seed)))


def t_learner(train: ModelFrame, target: DataFrame, spec: LearnerSpec, seed: int = C.SEED,
              keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Fit churn models for both arms on ``train`` and predict p0, p1, tau for ``target`` rows."""
    return fit_arms(train, spec, seed).predict(target, keep)


def cross_fit(vectors: DataFrame, inputs: Inputs, sample: Sample | None, chosen: dict[int, Sequence[str]], specs: Sequence[LearnerSpec],
              n_folds: int = C.N_FOLDS, seed: int = C.SEED, key: str = KEY) -> DataFrame:
    """Out-of-fold predictions of every learner for each feature count.

    ``chosen`` has the features of each count, and ``vectors`` the members' inputs ``x`` with their
    labels, ``propensity_fold`` and ``outcome_fold``. Trees and networks need a ``sample``. One row per
    member, count and learner: k, model, fold (of the outcome), e_fold, e_hat, p0, p1 and tau.
    """
    spark, places = vectors.sparkSession, {k: inputs.places(features) for k, features in chosen.items()}
    outside = {fold: scalings(vectors, inputs, fold) for fold in ("propensity_fold", "outcome_fold")}

    def logistic(k: int, fold: str, held: int, label: str, arm: int | None, settings: C.LogisticSettings) -> Task:
        scaling = outside[fold].get(held, outside[fold][min(outside[fold])])
        return Task(label, places[k], scaling.at(places[k]), settings, (fold, held), arm)

    jobs, sampled = {}, {}
    for held in range(n_folds):
        for k, own in places.items():
            jobs[k, held, "e", 0] = logistic(k, "propensity_fold", held, "outreach", None, C.PROPENSITY_LOGISTIC)
            for spec in specs:
                if spec.name.startswith("A_"):
                    jobs |= {(k, held, spec.name, arm): logistic(k, "outcome_fold", held, "churn", arm, spec.logistic) for arm in (0, 1)}
                else:
                    sampled |= {(k, held, spec.name, i): fit for i, fit in enumerate(learner_fits(spec, own, ("outcome_fold", held), seed))}
    models = dict(zip(jobs, fit_logistics(vectors, list(jobs.values()))))
    models |= dict(zip(sampled, run_each(spark, fit_one, sample, list(sampled.values()))))
    of = lambda held, names: [(places[k], models[k, held, name, i]) for k in places for name in names for i in (0, 1) if (k, held, name, i) in models]
    names = [spec.name for spec in specs]
    scored = vectors.select(key, F.col("outcome_fold").cast("int").alias("fold"), F.col("propensity_fold").cast("int").alias("e_fold"),
                            predict(F.col("x"), {held: of(held, ["e"]) for held in range(n_folds)}, F.col("propensity_fold")).alias("__e"),
                            (predict(F.col("x"), {held: of(held, names) for held in range(n_folds)}, F.col("outcome_fold")) if specs else F.array(F.lit(0.0))).alias("__y"))
    rows = []
    for i, k in enumerate(places):
        e_hat = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), F.col("__e")[i])).alias("e_hat")
        for j, name in enumerate(names or [""]):
            at = 2 * (i * len(specs) + j)
            p0, p1 = (F.get("__y", F.lit(at + arm)) for arm in (0, 1))
            rows.append(F.struct(F.lit(int(k)).alias("k"), F.lit(name).alias("model"), e_hat, p0.alias("p0"), p1.alias("p1"), (p0 - p1).alias("tau")))
    return scored.select(key, "fold", "e_fold", F.inline(F.array(*rows)))
