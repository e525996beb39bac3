"""The boosted classifiers behind the feature rankings, and how much each feature matters to them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..session import cut_lineage, spread
from .policy import doubly_robust_uplift
from .ranking import average_rank, global_rank
from .sampled_fits import Boosted, Inputs, Sample, draw_sample, fit_trees, predict, read_inputs, run_each
from .splits import holdout_split

KEY = "member_id"


@dataclass
class Classifier:
    """A boosted classifier of the column ``label``."""

    name: str
    label: str
    model: Boosted
    inputs: Inputs

    def predict(self, df: DataFrame, name: str, keep: Sequence[str] = (KEY,)) -> DataFrame:
        places = np.arange(len(self.inputs.slots))
        return df.select(*keep, predict(self.inputs.vector(), {0: [(places, self.model)]}, F.lit(0))[0].alias(name))

    def gain(self) -> dict[str, float]:
        """Each feature's share of the split gain; the indicators of a text feature count together."""
        total = dict.fromkeys(self.inputs.slots, 0.0)
        for name, gain in zip(self.inputs.slots, self.model.gain / max(self.model.gain.sum(), 1e-12)):
            total[name] += float(gain)
        return total


def fit_classifiers(spark: SparkSession, sample: Sample, wanted: dict[str, tuple[str, int | None]], settings: C.BoostSettings = C.CLASSIFIER_BOOST,
                    seed: int = C.SEED, early_stop: bool = True) -> dict[str, Classifier]:
    """Boosted models by name, each for a label column and one arm or all members.

    They are fitted on the rows whose ``split_name`` is train and stop early by the others;
    without ``early_stop`` they are fitted on all rows.
    """
    columns = sample.columns

    def rows(part: str, arm: int | None) -> np.ndarray:
        return np.flatnonzero((columns["split_name"] == part) & (True if arm is None else columns["outreach"] == arm))

    def fit(data: Sample, job: tuple[str, int | None]) -> Boosted:
        y = data.columns[job[0]].astype(float)
        if not early_stop:
            return fit_trees(data.x, y, settings, seed)
        train, held = rows("train", job[1]), rows("holdout", job[1])
        return fit_trees(data.x[train], y[train], settings, seed, data.x[held], y[held])

    models = run_each(spark, fit, sample, list(wanted.values()))
    return {name: Classifier(name, label, m, sample.inputs) for (name, (label, _)), m in zip(wanted.items(), models)}


def pair_donors(rows: DataFrame, repeats: int, seed: int, key: str = KEY) -> DataFrame:
    """``key, repeat, donor``: in each repeat every row gives its values to another one, in a circle of random order."""
    drawn = rows.select(key, F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    order = global_rank(drawn.withColumn("u", F.xxhash64(F.lit(seed), "repeat", key)), [("u", True), (key, True)], ["repeat"], "place")
    order = cut_lineage(order.select(key, "repeat", "place", "group_rows"))
    givers = order.select("repeat", (F.col("place") % F.col("group_rows") + 1).alias("place"), F.col(key).alias("donor"))
    return order.join(spread(givers), ["repeat", "place"]).select(key, "repeat", "donor")


#: Scores of one repeat that a task counts together.
SCORES_TOGETHER = 4_000_000


def shuffled_areas(pairs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], cuts: Sequence[float]) -> DataFrame:
    """repeat, place, auc: the exact ROC AUC of each of the scores that ``score`` gives ``x`` and ``given``, ties counting half.

    Scores are counted by stretches between the ``cuts``, and those equal to a cut by themselves. A tie
    goes on as one number, so a stretch stays small however many rows share a score.
    """
    cuts = np.unique(np.asarray(cuts, float))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, given = (batch[name].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for name in ("x", "given"))
            scores, y, repeat = score(x, given), batch["y"].to_numpy(zero_copy_only=False) == 1, batch["repeat"].to_numpy(zero_copy_only=False)
            for r in np.unique(repeat):
                rows = np.flatnonzero(repeat == r)
                own = scores[rows].T
                order = own.argsort(axis=1)
                own = np.take_along_axis(own, order, axis=1)
                first = np.flatnonzero(np.column_stack((np.ones(len(own), bool), own[:, 1:] != own[:, :-1])))
                value, place = own.ravel()[first], first // len(rows)
                pos = np.add.reduceat(y[rows][order].ravel().astype(np.int32), first)
                neg = np.diff(first, append=own.size) - pos
                stretch = np.searchsorted(cuts, value, "left") + np.searchsorted(cuts, value, "right")
                by = stretch.argsort(kind="stable")
                starts = np.flatnonzero(np.diff(stretch[by], prepend=-1))
                ends = pa.array(np.append(starts, len(by)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v[by], kind)) for v, kind in ((place, pa.int32()), (value, pa.float64()), (pos, pa.int32()), (neg, pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), r), pa.int32()), pa.array(stretch[by][starts], pa.int32()), *lists], ["repeat", "stretch", "place", "score", "pos", "neg"])

    def order_pairs(part: pa.Table) -> pa.Table:
        place, value, pos, neg = (part[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("place", "score", "pos", "neg"))
        order = np.lexsort((value, place))
        place, value = place[order], value[order]
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (value[1:] != value[:-1])))
        place, pos, neg = place[first], np.add.reduceat(pos[order].astype(np.int64), first), np.add.reduceat(neg[order].astype(np.int64), first)
        start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        below = neg.cumsum() - neg
        below -= np.repeat(below[start], np.diff(start, append=len(place)))
        sums = [np.add.reduceat(v, start) for v in (pos, neg, pos * (below + neg / 2))]
        same = [pa.array(np.full(len(start), part[name][0].as_py()), pa.int32()) for name in ("repeat", "stretch")]
        return pa.Table.from_arrays([*same, pa.array(place[start], pa.int32()), *map(pa.array, sums)], ["repeat", "stretch", "place", "pos", "neg", "pairs"])

    counted = pairs.select("repeat", "y", "x", "given").mapInArrow(count, "repeat int, stretch int, place array<int>, score array<double>, pos array<int>, neg array<int>")
    parts = counted.groupBy("repeat", "stretch").applyInArrow(order_pairs, "repeat int, stretch int, place int, pos long, neg long, pairs double")
    # A row for each stretch, repeat and feature.
    lower = Window.partitionBy("repeat", "place").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    sums = parts.groupBy("repeat", "place").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(F.col("pairs") + F.col("pos").cast("double") * F.col("below")).alias("pairs"))
    return sums.select("repeat", "place", F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("pairs") / (F.col("pos").cast("double") * F.col("neg"))).alias("auc"))


def permutation_importance(fitted: Classifier, rows: DataFrame, repeats: int = 5, seed: int = C.SEED) -> DataFrame:
    """feature, perm_mean, perm_std: how far the ROC AUC over all ``rows`` falls when one feature's values are shuffled.

    Each row meets one donor in each repeat and takes one feature at a time from it, so rows are
    shuffled once for all features. Features that the trees never ask about stay at 0.
    """
    model, slots = fitted.model, fitted.inputs.slots
    asked = sorted({slots[i] for i in np.unique(model.columns)}) if len(model.columns) else []
    names = list(dict.fromkeys(slots))
    places = np.flatnonzero(np.isin(slots, asked))
    owner = np.zeros(len(slots), int)
    owner[places] = [asked.index(slots[i]) + 1 for i in places]
    columns = fitted.inputs.columns()
    small = Boosted(model.start, np.searchsorted(places, model.columns), model.limits, model.leaves, model.gain)

    @F.arrow_udf("double")
    def score(own: pa.Array) -> pa.Array:
        x = own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
        return pa.array(small.swapped(x, x, np.zeros(len(places), int))[:, 0])

    every = rows.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    if not asked:
        return every.select("feature", F.lit(0.0).alias("perm_mean"), F.lit(0.0).alias("perm_std"))
    data = cut_lineage(rows.select(KEY, F.col(fitted.label).cast("int").alias("y"), F.array(*[columns[i] for i in places]).alias("x")))
    n = data.count()
    pairs = data.join(spread(pair_donors(data, repeats, seed)), KEY).join(spread(data.select(F.col(KEY).alias("donor"), F.col("x").alias("given"))), "donor")
    stretches = max(1, n * (len(asked) + 1) // SCORES_TOGETHER)
    cuts = data.select(score("x").alias("s")).agg(F.percentile_approx("s", [i / (stretches + 1) for i in range(1, stretches + 1)])).first()[0] or []
    area = shuffled_areas(pairs, lambda x, given: small.swapped(x, given, owner[places]), cuts)
    area = area.select("repeat", "place", F.coalesce("auc", F.lit(0.5)).alias("auc"))
    area = cut_lineage(area)
    drop = area.where("place > 0").join(area.where("place = 0").select("repeat", F.col("auc").alias("base")), "repeat")
    falls = drop.groupBy("place").agg(F.avg(F.col("base") - F.col("auc")).alias("perm_mean"), F.stddev_pop(F.col("base") - F.col("auc")).alias("perm_std"))
    falls = falls.withColumn("feature", F.element_at(F.lit(asked), F.col("place"))).drop("place")
    return every.join(falls, "feature", "left").select("feature", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("perm_mean", "perm_std")])


def gain_table(spark: SparkSession, fitted: Classifier) -> DataFrame:
    """feature, gain: the model's own importance, descending."""
    return spark.createDataFrame(sorted(fitted.gain().items(), key=lambda kv: (-kv[1], kv[0])), "feature string, gain double")


BASE_MODELS = {"churn": ("churn", None), "outreach": ("outreach", None), "churn_arm0": ("churn", 0), "churn_arm1": ("churn", 1)}


def proxy_rows(models: dict[str, Classifier], holdout: DataFrame) -> DataFrame:
    """Holdout members with ``proxy_label``, whether their doubly robust uplift is positive, and a new ``split_name``."""
    places = np.arange(len(models["churn"].inputs.slots))
    three = [(places, models[name].model) for name in ("churn_arm0", "churn_arm1", "outreach")]
    scored = holdout.select(KEY, F.col("churn").alias("y"), F.col("outreach").alias("t"), predict(models["churn"].inputs.vector(), {0: three}, F.lit(0)).alias("p"))
    labels = doubly_robust_uplift(scored.select(KEY, "y", "t", F.col("p")[0].alias("mu0"), F.col("p")[1].alias("mu1"), F.col("p")[2].alias("e")))
    labelled = cut_lineage(holdout.drop("split_name").join(spread(labels.select(KEY, "proxy_label")), KEY))
    split = holdout_split(labelled.select(KEY, "proxy_label"), F.col("proxy_label").cast("int"), C.PROXY_HOLDOUT_SHARE, "x", KEY)
    return cut_lineage(labelled.join(spread(split.select(KEY, "split_name")), KEY))


def fit_proxy(spark: SparkSession, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], early_stop: bool = True, seed: int = C.SEED) -> Classifier:
    """The classifier of a positive doubly robust uplift."""
    inputs, more = read_inputs(rows, numeric, categorical), ["proxy_label", "outreach", "split_name"]
    sample = draw_sample(rows.select(KEY, *more, inputs.vector().alias("x")), inputs, more)
    return fit_classifiers(spark, sample, {"uplift_proxy": ("proxy_label", None)}, seed=seed, early_stop=early_stop)["uplift_proxy"]


def permutation_ranking(churn: Classifier, outreach: Classifier, holdout: DataFrame, proxy: Classifier, proxy_holdout: DataFrame, seed: int = C.SEED) -> DataFrame:
    """feature, rank_churn_perm, rank_prop_perm, rank_uplift_perm, rank_mean."""
    out = None
    for name, fitted, rows, repeats in (("rank_churn_perm", churn, holdout, 5), ("rank_prop_perm", outreach, holdout, 5), ("rank_uplift_perm", proxy, proxy_holdout, 10)):
        table = cut_lineage(permutation_importance(fitted, rows, repeats, seed))
        ranked = average_rank(table.select("feature", "perm_mean"), "perm_mean", name).select("feature", name)
        out = ranked if out is None else out.join(ranked, "feature", "full")
    names = ["rank_churn_perm", "rank_prop_perm", "rank_uplift_perm"]
    present = sum((F.col(n).isNotNull().cast("int") for n in names), F.lit(0))
    total = sum((F.coalesce(n, F.lit(0.0)) for n in names), F.lit(0.0))
    return out.select("feature", *names, (total / present).alias("rank_mean"))


def gain_consensus(spark: SparkSession, models: Sequence[Classifier]) -> DataFrame:
    """0-based gain ranks for churn, outreach and uplift over the features all three share, and their mean."""
    out = None
    for name, fitted in zip(("rank_churn", "rank_prop", "rank_uplift"), models):
        order = sorted(fitted.gain().items(), key=lambda kv: (-kv[1], kv[0]))
        table = spark.createDataFrame([(f, i) for i, (f, _) in enumerate(order)], f"feature string, {name} int")
        out = table if out is None else out.join(table, "feature")
    return out.select("*", ((F.col("rank_churn") + F.col("rank_prop") + F.col("rank_uplift")) / 3.0).alias("rank_mean"))
