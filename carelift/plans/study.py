"""The members, models and predictions that the model jobs of one data folder share.

Each part is made when a job first needs it and stored for the jobs that follow, so that a
leaderboard after the policy grid, or a target list after the feature ranking, fits nothing again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import importance as I
from ..operators import learners as L
from ..operators import policy as P
from ..operators import resampling as R
from ..operators import splits as SP
from ..operators.sampled_fits import Inputs, Sample, draw_sample, read_inputs
from ..session import cut_lineage, spread
from ..sources.results import Results
from ..sources.tables import TRAINING_SCHEMAS, read_training_table
from . import features as FE

KEY = "member_id"
ALL_LEARNERS = tuple(L.LearnerSpec(m) for m in C.MODEL_NAMES)

#: Columns of the stored members that are no features.
PARTS = ("split_name", "propensity_fold", "outcome_fold")


class Study:
    """The training members' features, ranking and predictions."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = C.SEED, ranking: DataFrame | None = None):
        """``ranking`` is a stored result of ``feature_ranking``, computed if not given."""
        self.spark, self.data_dir, self.seed, self.given_ranking = spark, data_dir, seed, ranking

    @cached_property
    def results(self) -> Results:
        return Results(self.spark, self.data_dir, list(TRAINING_SCHEMAS))

    @cached_property
    def members(self) -> DataFrame:
        """Every training member's model inputs with labels, holdout and folds."""
        def make() -> DataFrame:
            labels = read_training_table(self.spark, self.data_dir, "churn_labels")
            frame = L.model_frame(FE.member_features(self.spark, self.data_dir, "counts+conc"))
            return frame.df.join(spread(SP.stratified_holdout(labels).select(KEY, "split_name")), KEY).join(spread(SP.stratified_folds(labels)), KEY)
        return self.results.get(make, "members")

    @cached_property
    def frame(self) -> L.ModelFrame:
        rows = self.members
        features = [(name, kind) for name, kind in rows.dtypes if name not in (KEY, *L.LABELS, *PARTS)]
        return L.ModelFrame(rows, tuple(c for c, kind in features if kind == "double"), tuple(c for c, kind in features if kind == "string"))

    @cached_property
    def inputs(self) -> Inputs:
        return read_inputs(self.members, self.frame.numeric, self.frame.categorical)

    @cached_property
    def vectors(self) -> DataFrame:
        """Every member's labels and parts, with all model inputs as one array ``x``."""
        return self.results.get(lambda: self.members.select(KEY, *L.LABELS, *PARTS, self.inputs.vector().alias("x")), "vectors")

    @property
    def holdout(self) -> DataFrame:
        return self.members.where("split_name = 'holdout'")

    @cached_property
    def sample(self) -> Sample:
        return draw_sample(self.vectors, self.inputs, [*L.LABELS, *PARTS])

    def classifier(self, name: str = "churn") -> I.Classifier:
        return I.fit_classifiers(self.spark, self.sample, {name: I.BASE_MODELS[name]}, seed=self.seed)[name]

    @cached_property
    def classifiers(self) -> dict[str, I.Classifier]:
        return I.fit_classifiers(self.spark, self.sample, I.BASE_MODELS, seed=self.seed)

    @cached_property
    def proxy_rows(self) -> DataFrame:
        return I.proxy_rows(self.classifiers, self.holdout)

    def proxy(self, early_stop: bool = True) -> I.Classifier:
        return I.fit_proxy(self.spark, self.proxy_rows, self.frame.numeric, self.frame.categorical, early_stop, self.seed)

    @cached_property
    def ranking(self) -> DataFrame:
        """All features with their ranks, the most important first."""
        def make() -> DataFrame:
            models = self.classifiers
            table = I.permutation_ranking(models["churn"], models["outreach"], self.holdout, self.proxy(), self.proxy_rows.where("split_name = 'holdout'"), self.seed)
            return table.orderBy("rank_mean", "feature")
        return self.given_ranking or self.results.get(make, "feature-ranking", self.seed)

    @cached_property
    def ranked(self) -> list[str]:
        """Feature names, the most important first; one short row for each reaches the driver."""
        return [r.feature for r in self.ranking.orderBy("rank_mean", "feature").select("feature").collect()]

    def top(self, k: int = C.FINAL_FEATURE_COUNT) -> tuple[L.ModelFrame, int]:
        return L.select_top_features(self.frame, self.ranked, k)

    def predictions(self, k: int = C.FINAL_FEATURE_COUNT, specs: Sequence[L.LearnerSpec] = ALL_LEARNERS, seed: int | None = None) -> DataFrame:
        """Out-of-fold predictions of every learner on the first ``k`` features, with the number of features used."""
        return self.grid_predictions([k], specs, seed)

    def grid_predictions(self, counts: Sequence[int], specs: Sequence[L.LearnerSpec], seed: int | None = None) -> DataFrame:
        """``predictions`` for several feature counts; those not stored yet are made together."""
        seed = self.seed if seed is None else seed

        def make(wanted: Sequence[int]) -> DataFrame:
            top = {k: self.top(k) for k in wanted}
            sample = self.sample if any(not s.name.startswith("A_") for s in specs) else None
            found = L.cross_fit(self.vectors, self.inputs, sample, {k: frame.features for k, (frame, _) in top.items()}, specs, seed=seed)
            return found.withColumn("n_used", F.element_at(F.create_map(*[F.lit(int(v)) for k, (_, used) in top.items() for v in (k, used)]), F.col("k")))
        if self.given_ranking is not None:
            return cut_lineage(make(counts))
        settings = {k: (k, tuple(specs), seed) for k in counts}
        if missing := [k for k in settings if not self.results.has("predictions", *settings[k])]:
            self.results.share(lambda: make(missing), "predictions", [settings[k] for k in missing])
        parts = [self.results.get(lambda: make([k]), "predictions", *own).where(F.col("k") == k) for k, own in settings.items()]
        return reduce(DataFrame.unionByName, parts)

    def propensity(self, k: int = C.FINAL_FEATURE_COUNT) -> DataFrame:
        """``member_id, fold, e_hat``: the probability of contact by models that didn't see the member."""
        known = self.given_ranking is None and self.results.has("predictions", k, ALL_LEARNERS, self.seed)
        rows = self.predictions(k, ALL_LEARNERS).where(F.col("model") == C.MODEL_NAMES[0]) if known else self.predictions(k, ())
        return rows.select(KEY, F.col("e_fold").alias("fold"), "e_hat")


GRID_KEYS = ["k", "n_used", "model", "variant"]


def grid_variants(preds: DataFrame, members: DataFrame, grid: C.GridSettings = C.GridSettings()) -> DataFrame:
    """The eight scores per (K, model, member) with the outcome columns t, y, e."""
    outcomes = members.select(KEY, F.col("outreach").cast("int").alias("t"), F.col("churn").cast("int").alias("y"))
    # Joined before each prediction becomes eight scores.
    rows = SP.seeded_random_scores(preds.join(spread(outcomes), KEY), grid.feature_counts, grid.models, grid.seed)
    return P.score_variants(rows, "tau", "p0", keep=["k", "n_used", "model", "e_hat", "t", "y"], random_score="z").withColumnRenamed("e_hat", "e")


def evaluate_grid(cells: DataFrame) -> DataFrame:
    ev = P.evaluate_cells(cells, GRID_KEYS)
    return ev.select(F.col("k").cast("int"), F.col("n_used").cast("int"), "model", "variant",
                     F.col("auqc").alias("oof_auqc"), "overall_uplift", "uplift10", "saved10", "uplift30", "saved30",
                     F.col("n_pos").cast("long"), F.col("n_guard").cast("long"))


class Grid:
    """Every configuration of the policy grid: its evaluation, curve and break-even counts, each stored once."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: C.GridSettings = C.GridSettings()):
        self.study, self.settings = Study(spark, data_dir, settings.seed), settings

    def spec(self, model: str) -> L.LearnerSpec:
        return L.LearnerSpec(model, boost=self.settings.arm_boost, network=self.settings.network)

    @cached_property
    def predictions(self) -> DataFrame:
        specs = tuple(map(self.spec, self.settings.models))
        return self.study.grid_predictions(self.settings.feature_counts, specs)

    @cached_property
    def variants(self) -> DataFrame:
        return grid_variants(self.predictions, self.study.members, self.settings)

    @property
    def cells(self) -> DataFrame:
        """Every configuration's ranked members summed up, which all of the grid's tables are made from."""
        return self.study.results.get(lambda: P.score_cells(self.variants, group_cols=GRID_KEYS, ratios=C.BREAK_EVEN_RATIOS), "grid-cells", self.settings)

    @property
    def rows(self) -> DataFrame:
        """One row for each configuration, the best first."""
        return self.study.results.get(lambda: evaluate_grid(self.cells).orderBy(F.desc("oof_auqc"), "k", "model", "variant"), "grid", self.settings)

    @property
    def curves(self) -> DataFrame:
        def make() -> DataFrame:
            curve = P.curve_of_cells(self.cells, ["k", "model", "variant"])
            return curve.select("k", "model", "variant", F.col("bin").cast("int"), "x", F.col("n").cast("long"), "saved", "saved_random")
        return self.study.results.get(make, "grid-curves", self.settings)

    @property
    def break_even(self) -> DataFrame:
        def make() -> DataFrame:
            above = F.array(*[F.struct(F.lit(float(r)).alias("k_ratio"), F.col("above")[i].alias("above")) for i, r in enumerate(C.BREAK_EVEN_RATIOS)])
            rows = self.cells.select("k", "model", "variant", F.inline(above))
            return rows.groupBy("k", "model", "variant", "k_ratio").agg(F.sum("above").alias("n"))
        return self.study.results.get(make, "grid-break-even", self.settings)

    def confidence(self, resamples: int = C.RESAMPLES) -> DataFrame:
        """Spread of each configuration's area over resampled members, and its share of first places."""
        def make() -> DataFrame:
            groups = ["k", "model", "variant"]
            ranked = P.rank_members(self.variants, "score", "t", "y", "e", groups)
            areas = R.resampled_areas(ranked, R.draw_members(self.study.members, resamples, self.settings.seed), groups)
            return R.area_spread(areas, groups)
        return self.study.results.get(make, "grid-confidence", self.settings, resamples)

    def scores(self, k: int, model: str, variant: str, seed: int | None = None) -> DataFrame:
        """One configuration's score over all training members, with t, y and e; ``seed`` refits its learner."""
        one = self.study.predictions(k, tuple(map(self.spec, self.settings.models))) if seed is None else self.study.predictions(k, (self.spec(model),), seed)
        scored = grid_variants(one.where(F.col("model") == model), self.study.members, C.GridSettings(feature_counts=(k,), models=(model,), seed=self.settings.seed))
        return scored.where(F.col("variant") == variant).select(KEY, "score", "t", "y", "e")
