"""Model jobs: feature ranking, uplift learners, the policy grid and the scoring run.

The jobs share features, rankings and predictions through ``study``. Fitted models, their losses
and the ranked feature names are the only things that reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.hashing import unit_hash
from ..operators import importance as I
from ..operators import learners as L
from ..operators import metrics as M
from ..operators import policy as P
from ..operators import quality as Q
from ..operators import sizing as S
from ..operators import splits as SP
from ..operators import titles as TT
from ..operators.ranking import global_rank
from ..operators.sampled_fits import read_inputs
from ..operators.shared_trunk import fit_shared_trunk
from ..session import cut_lineage, scratch_path, spread
from ..sources.sinks import write_ranked_csv
from ..sources.results import Results
from ..sources.tables import SCORING_TABLES, TRAINING_SCHEMAS, Cohort, read_raw, read_scoring, read_training_table
from . import features as FE
from . import quality as QP
from .study import ALL_LEARNERS, KEY, Grid, Study



def training_frame(spark: SparkSession, data_dir: str) -> L.ModelFrame:
    """The model frame of the counts+conc training features, materialised once."""
    feats = cut_lineage(FE.member_features(spark, data_dir, "counts+conc"))
    return L.model_frame(feats)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.stratified_holdout(read_training_table(spark, data_dir, "churn_labels"))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs: key and labels, then every feature with flags as numbers and gaps filled."""
    return training_frame(spark, data_dir).df


def standardize_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's encoded feature vector, with the encoder fitted on the train part only."""
    mf = training_frame(spark, data_dir)
    rows = mf.df.join(spread(_split(spark, data_dir).select(KEY, "split_name")), KEY)
    enc = L.fit_encoder(rows.where("split_name = 'train'"), mf.numeric, mf.categorical)
    return enc.transform(rows).select(KEY, "split_name", vector_to_array(L.FEATURES).alias("encoded"))


# ---- classifiers and rankings -------------------------------------------------------------

def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-stopped boosted churn classifier fitted on the train part, predicting the holdout."""
    study = Study(spark, data_dir)
    return study.classifier().predict(study.holdout, "p_churn")


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted churn classifier's own importance per feature, descending."""
    return I.gain_table(spark, Study(spark, data_dir).classifier())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the churn classifier's holdout AUC drop when a feature is shuffled."""
    study = Study(spark, data_dir)
    return I.permutation_importance(study.classifier(), study.holdout)


def uplift_proxy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy classifier of a positive doubly robust uplift, predicting its 35% holdout part."""
    study = Study(spark, data_dir)
    rows = study.proxy_rows.where("split_name = 'holdout'").withColumn("proxy_label", F.col("proxy_label").cast("int"))
    return study.proxy().predict(rows, "p_uplift", (KEY, "proxy_label"))


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation-importance ranks for churn, outreach and the uplift proxy, and their mean, best first."""
    return Study(spark, data_dir).ranking


def gain_consensus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain-importance ordinal ranks of the three models over shared features, and their mean."""
    study = Study(spark, data_dir)
    return I.gain_consensus(spark, [study.classifiers["churn"], study.classifiers["outreach"], study.proxy(early_stop=False)])


def model_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, validation loss, ROC AUC and average precision of the models behind the feature ranking."""
    study = Study(spark, data_dir)
    proxy, holdout = study.proxy(), study.holdout
    rows = study.proxy_rows.where("split_name = 'holdout'")
    scored = [study.classifiers[name].predict(holdout if arm is None else holdout.where(F.col("outreach") == arm), "score", (F.lit(name).alias("model"), F.col(label).alias("y"), KEY))
              for name, (label, arm) in I.BASE_MODELS.items()]
    scored.append(proxy.predict(rows, "score", (F.lit("uplift_proxy").alias("model"), F.col("proxy_label").alias("y"), KEY)))
    every = scored[0]
    for part in scored[1:]:
        every = every.unionByName(part)
    every = cut_lineage(every)
    losses = {name: [v for _, v in m.model.losses] for name, m in [*study.classifiers.items(), ("uplift_proxy", proxy)]}
    fits = spark.createDataFrame([(n, len(v), v.index(min(v)) + 1, min(v)) for n, v in losses.items() if v], "model string, rounds_run int, best_round int, best_valid_loss double")
    sizes = every.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("y").cast("long")).alias("positives"))
    area, precision = M.roc_auc(every, "score", "y", ["model"]), M.average_precision(every, "score", "y", ["model"])
    both = (F.col("positives") > 0) & (F.col("positives") < F.col("n"))
    table = sizes.join(fits, "model").join(area.select("model", "auc"), "model", "left").join(precision, "model", "left")
    return table.select("model", "n", "positives", "rounds_run", "best_round", "best_valid_loss",
                        F.when(both, F.col("auc")).alias("roc_auc"), F.when(both, F.col("ap")).alias("average_precision"))


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each grid feature count K, the features kept (by rank, then column order) and how many."""
    study = Study(spark, data_dir)
    rows = [(int(k), int(used), i + 1, f) for k in C.FEATURE_COUNTS for mf, used in [study.top(k)] for i, f in enumerate(mf.features)]
    return spark.createDataFrame(rows, "k int, n_used int, position int, feature string")


# ---- uplift learners ------------------------------------------------------------------------

def _holdout_learner(spark: SparkSession, data_dir: str, spec: L.LearnerSpec) -> DataFrame:
    study = Study(spark, data_dir)
    mf, _ = study.top()
    return L.t_learner(L.ModelFrame(mf.df.where("split_name = 'train'"), mf.numeric, mf.categorical), study.holdout, spec)


def t_learner_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-arm class-balanced logistic churn models on the train part; p0, p1, tau for the holdout."""
    return _holdout_learner(spark, data_dir, ALL_LEARNERS[0])


def t_learner_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-arm boosted-tree churn models on the train part; p0, p1, tau for the holdout."""
    return _holdout_learner(spark, data_dir, ALL_LEARNERS[1])


def two_head_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """A network with a shared trunk and a head for each arm, fitted on the train part; p0, p1, tau for the holdout."""
    return _holdout_learner(spark, data_dir, ALL_LEARNERS[2])


def two_head_network_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's losses after each epoch, beside that of a model without skill; the kept epoch is marked."""
    study = Study(spark, data_dir)
    mf, _ = study.top()
    train = mf.df.where("split_name = 'train'")
    inputs = read_inputs(train, mf.numeric, mf.categorical)
    fitted = fit_shared_trunk(train.select(KEY, *L.LABELS, inputs.vector().alias("x")), inputs, seed=study.seed)
    rows = [(i + 1, *losses, fitted.no_skill, i == fitted.best) for i, losses in enumerate(fitted.losses)]
    return spark.createDataFrame(rows, "epoch int, train_loss double, valid_loss double, no_skill_loss double, kept boolean")


def oof_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fitted, class-balanced logistic propensity of outreach for every training member."""
    return Study(spark, data_dir).propensity()


def cross_fit_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold p0, p1, tau of the three learners for every training member, with e_hat."""
    return Study(spark, data_dir).predictions().select(KEY, "model", "fold", "e_hat", "p0", "p1", "tau")


# ---- policy grid ----------------------------------------------------------------------------

def grid_qini_curves(spark: SparkSession, data_dir: str, grid: C.GridSettings = C.GridSettings()) -> DataFrame:
    """The Qini curve of every configuration of the grid."""
    return Grid(spark, data_dir, grid).curves


def grid_break_even_counts(spark: SparkSession, data_dir: str, grid: C.GridSettings = C.GridSettings()) -> DataFrame:
    """How many members each configuration of the grid would contact at each ratio of call cost to member value."""
    return Grid(spark, data_dir, grid).break_even


def grid_confidence(spark: SparkSession, data_dir: str, grid: C.GridSettings = C.GridSettings()) -> DataFrame:
    """How sure the grid's winner is: each configuration's AUQC, its range over resampled members, and its share of wins.

    No model is fitted again: the resamples use the out-of-fold scores of the grid.
    """
    run = Grid(spark, data_dir, grid)
    return run.rows.select("k", "model", "variant", "oof_auqc").join(run.confidence(), ["k", "model", "variant"])


def policy_grid(spark: SparkSession, data_dir: str, grid: C.GridSettings = C.GridSettings()) -> DataFrame:
    """IPW Qini area and uplift at 10% and 30% for every (K, model, score variant), best first.

    The configurations' curves and break-even counts are stored with it.
    """
    run = Grid(spark, data_dir, grid)
    rows, _, _ = run.rows, run.curves, run.break_even
    return rows.orderBy(F.desc("oof_auqc"), "k", "model", "variant")


def winner_stability(spark: SparkSession, data_dir: str, grid: C.GridSettings = C.GridSettings(),
                     winners: int = 3) -> DataFrame:
    """The three best configurations refitted with new seeds: AUQC and the 10%/30% uplift report."""
    run = Grid(spark, data_dir, grid)
    best = leaderboard_from(run.rows, winners).orderBy("position").collect()
    frames = []
    for i, row in enumerate(best):
        data = run.scores(row["k"], row["model"], row["variant"], grid.seed + C.STABILITY_SEED_OFFSET + i)
        area = P.auqc(data, "score", "t", "y", "e")
        report = P.uplift_report(data, "score", "t", "y", "e")
        frames.append(report.crossJoin(area.select("auqc")).select(
            F.lit(i).alias("winner"), F.lit(int(row["k"])).alias("k"), F.lit(row["model"]).alias("model"),
            F.lit(row["variant"]).alias("variant"), "auqc", F.col("k_pct").cast("int"), F.col("n").cast("long"),
            "uplift", "saved", "n0_eff", "n1_eff", "n_t0y0", "n_t0y1", "n_t1y0", "n_t1y1"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class Campaign:
    """How members are scored for a target list, and how many go on it."""

    k: int = C.FINAL_FEATURE_COUNT
    model: str = C.MODEL_NAMES[0]
    variant: str = P.alpha_label(C.FINAL_ALPHA)
    size: int = C.TARGET_LIST_SIZE


def _winner_curve(spark: SparkSession, data_dir: str, grid: C.GridSettings) -> tuple[DataFrame, DataFrame]:
    """The best configuration as a row, and its 200-bin Qini curve."""
    run = Grid(spark, data_dir, grid)
    best = leaderboard_from(run.rows, 1)
    win = best.first()
    data = run.scores(win["k"], win["model"], win["variant"])
    return best, run.study.results.get(lambda: P.qini_curve(data, "score", "t", "y", "e", n_bins=C.SIZING_BINS), "winner-curve", grid)


def campaign_sizing(spark: SparkSession, data_dir: str, grid: C.GridSettings = C.GridSettings(), out_dir: str | None = None) -> DataFrame:
    """Knee of the winner's 200-bin net Qini curve, priced for three member values and call costs.

    Writes two tables to ``out_dir``, by default a new folder under the checkpoint folder:
    ``profit``, the winner's profit for every list length, and ``campaign``, which
    ``read_campaign`` turns into the settings of a target list.
    """
    best, curve = _winner_curve(spark, data_dir, grid)
    knee = cut_lineage(S.knee_point(S.smooth_curve(curve)))
    folder = out_dir or scratch_path(spark, "campaign")
    S.profit_curve(curve).write.parquet(f"{folder}/profit")
    best.crossJoin(knee).select("k", "model", "variant", F.col("n_knee").alias("size")).write.parquet(f"{folder}/campaign")
    return S.roi_grid(knee)


def read_campaign(spark: SparkSession, folder: str) -> Campaign:
    """The winner and list length that ``campaign_sizing`` wrote to ``folder``."""
    return Campaign(**spark.read.parquet(f"{folder}/campaign").first().asDict())


def sized_campaign(spark: SparkSession, data_dir: str, grid: C.GridSettings = C.GridSettings()) -> Campaign:
    """The settings that ``campaign_sizing`` comes to, which a sizing in the same application has already stored."""
    def make() -> DataFrame:
        campaign_sizing(spark, data_dir, grid, folder := scratch_path(spark, "campaign"))
        return spark.read.parquet(f"{folder}/campaign")
    return Campaign(**Study(spark, data_dir, grid.seed).results.get(make, "campaign", grid).first().asDict())


def winner_profit_curve(spark: SparkSession, data_dir: str, grid: C.GridSettings = C.GridSettings()) -> DataFrame:
    """Profit of contacting the winner's top n members for every n and three scenarios."""
    return S.profit_curve(_winner_curve(spark, data_dir, grid)[1])


# ---- the scoring run ------------------------------------------------------------------------

def shift_keys(cohort: Cohort) -> tuple[Cohort, int]:
    """The cohort with the ids in its logs moved by the shift that matches most members, and that shift."""
    logs = {"app": cohort.app, "web": cohort.web, "claims": cohort.claims}
    shift = Q.key_offset_alignment(cohort.members, logs).where("chosen").first()["shift"]
    return Cohort(cohort.members, *[log.withColumn(KEY, F.col(KEY) + shift) for log in logs.values()]), shift


def rows_per_member(cohort: Cohort) -> DataFrame:
    """``member_id, app_rows, web_rows, claim_rows``: how many rows of each log belong to each distinct member."""
    out = cohort.members.select(KEY).distinct()
    names = {"app_rows": cohort.app, "web_rows": cohort.web, "claim_rows": cohort.claims}
    for name, log in names.items():
        out = out.join(spread(log.groupBy(KEY).agg(F.count(F.lit(1)).alias(name))), KEY, "left")
    return out.select(KEY, *[F.coalesce(name, F.lit(0)).alias(name) for name in names])


def _everything(spark: SparkSession, data_dir: str) -> Results:
    """Stored results that depend on the tables of both cohorts."""
    return Results(spark, data_dir, [*TRAINING_SCHEMAS, *SCORING_TABLES])


def scoring_features(spark: SparkSession, data_dir: str, align_keys: bool = False) -> DataFrame:
    """Feature rows of every distinct scoring member, with the titles of the training log.

    With ``align_keys``, ids in the scoring logs are first moved to match the members.
    """
    def make() -> DataFrame:
        scoring = FE.distinct_members(read_scoring(spark, data_dir))
        if align_keys:
            scoring, _ = shift_keys(scoring)
        return FE.build_member_features(scoring, "counts+conc", TT.fit_title_vocabulary(read_training_table(spark, data_dir, "web_visits")))
    return _everything(spark, data_dir).get(make, "scoring-features", align_keys)


def scoring_frames(spark: SparkSession, data_dir: str, k: int = C.FINAL_FEATURE_COUNT, align_keys: bool = False, all_needed: bool = True):
    """Training model frame on the top-k features, and the aligned scoring rows (one per member id)."""
    mf, used = Study(spark, data_dir).top(k)
    if used < k and all_needed:
        raise ValueError(f"only {used} of the {k} selected features exist")
    aligned, report = L.align_features(scoring_features(spark, data_dir, align_keys), mf)
    return mf, aligned, report


def score_population(spark: SparkSession, data_dir: str, alpha: float = C.FINAL_ALPHA) -> DataFrame:
    """Logistic two-model learner on all training members; risk-weighted uplift per scoring member."""
    def make() -> DataFrame:
        mf, aligned, _ = scoring_frames(spark, data_dir)
        return score_rows(mf, aligned, alpha)
    return _everything(spark, data_dir).get(make, "scores", alpha)


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each scoring member is predicted to leave without and with contact: every feature's part of the log odds.

    A part is measured against the mean training member, whose log odds are in the rows '(average)'.
    """
    mf, aligned, _ = scoring_frames(spark, data_dir)
    return L.fit_arms(mf, ALL_LEARNERS[0]).explain(aligned, mf.df)


def score_rows(mf: L.ModelFrame, aligned: DataFrame, alpha: float = C.FINAL_ALPHA) -> DataFrame:
    """Scores of aligned members by models of all training members."""
    return risk_weighted(L.t_learner(mf, aligned, ALL_LEARNERS[0]), alpha)


def risk_weighted(preds: DataFrame, alpha: float = C.FINAL_ALPHA) -> DataFrame:
    """Add ``score``: the predicted uplift times a power of the risk, floored at zero."""
    p0 = clip_p(F.col("p0"))
    p1 = clip_p(F.col("p1"))
    tau = p0 - p1
    return preds.select(KEY, p0.alias("p0"), p1.alias("p1"), tau.alias("tau"),
                        F.greatest(F.lit(0.0), tau * F.pow(p0, F.lit(float(alpha)))).alias("score"))


def clip_p(c):
    return F.least(F.greatest(c, F.lit(C.PROB_CLIP)), F.lit(1 - C.PROB_CLIP))


def campaign_scores(mf: L.ModelFrame, aligned: DataFrame, campaign: Campaign) -> DataFrame:
    """``member_id, prioritization_score`` by the campaign's learner and score variant, floored at zero."""
    preds = L.t_learner(mf, aligned, L.LearnerSpec(campaign.model))
    p0, p1 = clip_p(F.col("p0")), clip_p(F.col("p1"))
    rows = P.score_variants(preds.select(KEY, p0.alias("p0"), (p0 - p1).alias("tau")), random_k=campaign.k, random_model=campaign.model)
    return rows.where(F.col("variant") == campaign.variant).select(KEY, F.greatest(F.lit(0.0), F.col("score")).alias("prioritization_score"))


def ranked_targets(scores: DataFrame, size: int) -> DataFrame:
    """The ``size`` best members with their rank. The list may be as long as the cohort."""
    ranked = global_rank(scores, [("prioritization_score", False), (KEY, True)])
    return cut_lineage(ranked.where(F.col("rank") <= size).select(KEY, "prioritization_score", F.col("rank").cast("int").alias("rank")))


def target_list(spark: SparkSession, data_dir: str, out_dir: str | None = None, campaign: Campaign = Campaign(), align_keys: bool = False) -> DataFrame:
    """The highest-priority scoring members, 1550 by default, ranked from 1; written as CSV in rank order."""
    mf, aligned, _ = scoring_frames(spark, data_dir, campaign.k, align_keys)
    out = ranked_targets(campaign_scores(mf, aligned, campaign), campaign.size)
    write_ranked_csv(out, out_dir or scratch_path(spark, "target-list"), bounded=campaign.size <= C.TARGET_LIST_SIZE)
    return out.orderBy("rank")


def winner_target_list(spark: SparkSession, data_dir: str, out_dir: str | None = None, grid: C.GridSettings = C.GridSettings()) -> DataFrame:
    """The target list made with the grid winner's feature count, learner, score variant and knee-sized campaign."""
    campaign = sized_campaign(spark, data_dir, grid)
    mf, aligned, _ = scoring_frames(spark, data_dir, campaign.k, all_needed=False)
    out = ranked_targets(campaign_scores(mf, aligned, campaign), campaign.size)
    write_ranked_csv(out, out_dir or scratch_path(spark, "winner-target-list"))
    return out.select("*", F.lit(campaign.k).alias("k"), F.lit(campaign.model).alias("model"), F.lit(campaign.variant).alias("variant")).orderBy("rank")


#: Shares of the scored members for which a campaign is checked against what happened.
VALIDATED_SHARES = (0.1, 0.2, 0.3, 0.4, 0.5, 1.0)


def _later_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``member_id, outreach, churn`` after the scoring run, without members of the training cohort."""
    outcomes = read_raw(spark, data_dir, "test_outcomes").select(KEY, "outreach", "churn")
    return outcomes.join(spread(read_training_table(spark, data_dir, "churn_labels").select(KEY)), KEY, "left_anti")


def outcome_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn prevented among the best-scored members, beside random targeting, by outcomes that came in later.

    Contact was by lot, so each arm had even odds. Members of the training cohort don't count.
    """
    outcomes = _later_outcomes(spark, data_dir).select(KEY, F.col("outreach").alias("t"), F.col("churn").alias("y"), F.lit(0.5).alias("e"))
    return validate_scores(score_population(spark, data_dir).select(KEY, "score").join(spread(outcomes), KEY))


def retrain_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring models retrained with half of the members whose outcomes came in, against the old ones on the other half.

    The retrained models' coefficients are stored for later scoring runs.
    """
    mf, aligned, _ = scoring_frames(spark, data_dir)
    fresh = aligned.join(spread(_later_outcomes(spark, data_dir)), KEY).withColumn("joins", unit_hash("n", KEY) < 0.5)
    columns = [KEY, *L.LABELS, *[f"`{c}`" for c in mf.features]]
    more = L.ModelFrame(mf.df.select(*columns).union(fresh.where("joins").select(*columns)), mf.numeric, mf.categorical)
    models = L.fit_arms(more, ALL_LEARNERS[0])
    _everything(spark, data_dir).get(lambda: models.coefficients(spark), "retrained-models")
    test = fresh.where("not joins")
    scores = score_population(spark, data_dir).select(KEY, F.lit("old").alias("model"), "score")
    scores = scores.union(risk_weighted(models.predict(test)).select(KEY, F.lit("retrained"), "score"))
    rows = scores.join(spread(test.select(KEY, F.col("outreach").alias("t"), F.col("churn").alias("y"), F.lit(0.5).alias("e"))), KEY)
    report = P.uplift_report(cut_lineage(rows), "score", "t", "y", "e", ["model"], VALIDATED_SHARES)
    return report.select("model", F.col("k_pct").cast("int").alias("k_pct"), F.col("n").cast("long").alias("n"), "uplift", "saved")


def validate_scores(scored: DataFrame) -> DataFrame:
    """``uplift_report`` of ``member_id, score, t, y, e`` at several shares, with what random targeting would prevent."""
    report = cut_lineage(P.uplift_report(scored, "score", "t", "y", "e", fractions=VALIDATED_SHARES).where("n_t0y0 + n_t0y1 + n_t1y0 + n_t1y1 > 0"))
    every = report.where("k_pct = 100").select(F.col("uplift").alias("overall"))
    return report.crossJoin(every).select(
        F.col("k_pct").cast("int").alias("k_pct"), F.col("n").cast("long").alias("n"), "uplift", "saved", (F.col("n") * F.col("overall")).alias("saved_random"),
        "n0_eff", "n1_eff", "n_t0y0", "n_t0y1", "n_t1y0", "n_t1y1")


def flagged_outreach_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every scoring member ranked by uplift score, the top 30% flagged; written as CSV in rank order."""
    scores = score_population(spark, data_dir).select(KEY, F.col("score").alias("uplift_score"))
    out = cut_lineage(S.rank_and_flag(scores))
    write_ranked_csv(out, out_dir or scratch_path(spark, "flagged-outreach-list"))
    return out


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring feature rows with the training top-60 columns in training order (gaps 'NA' or 0).

    Every row also names the training columns that scoring data lack, those only they have, and
    those that stand in another order there.
    """
    _, aligned, report = scoring_frames(spark, data_dir)
    names = {f"{kind}_features": F.array(*map(F.lit, report[kind])).cast("array<string>") for kind in ("missing", "extra", "moved")}
    return aligned.withColumns(names)


def _report_rows(report: DataFrame, section: str, names: list[str], values: list[str]) -> DataFrame:
    """A report in long form: ``check`` is the row's names and the column that ``value`` comes from."""
    cells = F.array(*[F.struct(F.concat_ws(".", *names, F.lit(v)).alias("check"), F.col(v).cast("double").alias("value")) for v in values])
    return report.select(F.lit(section).alias("section"), F.inline(cells))


def scoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the scoring run as (section, check, value) rows.

    Sections: the tables' rows and keys, unreadable dates, label rates, feature alignment,
    scores, and the target list with its first and last ten scores.
    """
    mf, aligned, report = scoring_frames(spark, data_dir)
    scores = score_population(spark, data_dir)
    targets = S.top_n_targets(scores.select(KEY, F.col("score").alias("prioritization_score")))
    targets = cut_lineage(targets)
    audit = S.target_list_audit(targets).first().asDict()
    spread = scores.agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("min"), F.max("score").alias("max"),
                        F.avg("score").alias("mean"), F.count(F.when(F.col("score") > 0, 1)).alias("n_pos")).first()
    nulls = aligned.agg(*[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}")
                          for i, c in enumerate(mf.features)]).first()
    rows = [
        ("alignment", "n_features", float(report["n_features"])),
        ("alignment", "missing_columns", float(len(report["missing"]))),
        ("alignment", "extra_columns", float(len(report["extra"]))),
        ("alignment", "null_cells", float(sum(nulls))),
        ("scores", "members", float(spread["n"])),
        ("scores", "min", float(spread["min"] or 0.0)),
        ("scores", "max", float(spread["max"] or 0.0)),
        ("scores", "mean", float(spread["mean"] or 0.0)),
        ("scores", "positive", float(spread["n_pos"])),
    ]
    rows += [("target_list", k, float(v)) for k, v in audit.items() if v is not None]
    rows += [("target_list", f"score at rank {r['rank']}", r["prioritization_score"]) for r in S.list_extremes(targets).collect()]
    keys = _report_rows(QP.key_integrity(spark, data_dir), "keys", ["table_name"], ["rows", "distinct_keys", "null_keys", "duplicates"])
    dates = _report_rows(QP.datetime_quality(spark, data_dir), "dates", ["table_name", "column_name"], ["bad", "pct_bad"])
    labels = _report_rows(QP.label_rates(spark, data_dir), "labels", ["split_name"], ["n", "churn_rate", "outreach_rate"])
    return keys.union(dates).union(labels).union(spark.createDataFrame(rows, "section string, check string, value double"))


def leaderboard_from(grid_rows: DataFrame, top: int = 6) -> DataFrame:
    ordered = grid_rows.orderBy(F.desc("oof_auqc"), "k", "model", "variant").limit(top)
    # At most ``top`` rows reach this window.
    w = Window.orderBy(F.desc("oof_auqc"), "k", "model", "variant")
    return ordered.select(F.row_number().over(w).cast("int").alias("position"), "k", "model", "variant",
                          "oof_auqc", "saved10", "saved30")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six best grid configurations by out-of-fold AUQC, with their position."""
    return leaderboard_from(policy_grid(spark, data_dir))


def best_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best configuration of each learner by out-of-fold AUQC."""
    g = policy_grid(spark, data_dir)
    w = Window.partitionBy("model").orderBy(F.desc("oof_auqc"), "k", "variant")
    return g.select("*", F.row_number().over(w).alias("__r")).where(F.col("__r") == 1).select(
        "model", "k", "variant", "oof_auqc", "saved10", "saved30")


def best_per_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each learner and risk exponent, the feature count with the best out-of-fold AUQC."""
    g = policy_grid(spark, data_dir).where(~F.col("variant").isin("RISK_p0", "RAND"))
    alpha = F.when(F.col("variant") == "BASE", F.lit(0.0)).otherwise(
        F.regexp_extract("variant", r"=(.*)$", 1).cast("double"))
    g = g.select("*", alpha.alias("alpha"))
    w = Window.partitionBy("model", "alpha").orderBy(F.desc("oof_auqc"), "k")
    return g.select("*", F.row_number().over(w).alias("__r")).where(F.col("__r") == 1).select(
        "model", "alpha", "k", "oof_auqc")
