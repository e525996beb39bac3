"""Inverse-propensity-weighted evaluation of targeting scores.

Inputs are member-level frames with a score, the observed treatment ``t``
(outreach), outcome ``y`` (churn) and propensity ``e``. Every operator takes
optional grouping columns so a whole grid of configurations is evaluated in
one plan: members are ranked once per group with the distributed ranking of
:mod:`ranking`, each rank is assigned to the first Qini cut that covers it,
sums are taken per (group, bin), and only the small per-bin table is
accumulated with windows. ``score_cells`` does the same for many groups at
once, with members in lists.

Sign convention: uplift = churn rate without contact minus churn rate with
contact, so a positive value means contact prevents churn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import clip, count_where, cut_size
from ..functions.hashing import random_seed, seeded_normal
from ..session import cut_lineage, spread
from .ranking import global_rank

KEY = "member_id"


def ipw_weights(t: str = "t", y: str = "y", e: str = "e") -> list[Column]:
    tt, yy, ee = F.col(t).cast("double"), F.col(y).cast("double"), F.col(e).cast("double")
    w1 = tt / ee
    w0 = (F.lit(1.0) - tt) / (F.lit(1.0) - ee)
    return [w1.alias("__w1"), w0.alias("__w0"), (w1 * yy).alias("__w1y"), (w0 * yy).alias("__w0y")]


def uplift_from_sums(w0: Column, w0y: Column, w1: Column, w1y: Column, min_weight: float = C.MIN_ARM_WEIGHT) -> Column:
    """sum(w0*y)/W0 - sum(w1*y)/W1, or 0 when either arm's weight sum is below ``min_weight``."""
    return F.when((w0 < F.lit(min_weight)) | (w1 < F.lit(min_weight)), F.lit(0.0)).otherwise(w0y / w0 - w1y / w1)


def ipw_uplift(df: DataFrame, t: str = "t", y: str = "y", e: str = "e", group_cols: Sequence[str] = (),
               min_weight: float = C.MIN_ARM_WEIGHT) -> DataFrame:
    """Overall IPW uplift with both arms' weight sums: n, n0_eff, n1_eff, overall_uplift."""
    g = list(group_cols)
    sums = df.select(*g, *ipw_weights(t, y, e)).groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.sum("__w0").alias("n0_eff"), F.sum("__w1").alias("n1_eff"),
        F.sum("__w0y").alias("__s0"), F.sum("__w1y").alias("__s1"))
    return sums.select(*g, "n", "n0_eff", "n1_eff",
                       uplift_from_sums(F.col("n0_eff"), F.col("__s0"), F.col("n1_eff"), F.col("__s1"),
                                        min_weight).alias("overall_uplift"))


def rank_by_score(df: DataFrame, score: str = "score", group_cols: Sequence[str] = (), key: str = KEY) -> DataFrame:
    """Position 1..N by score descending, then key ascending, within each group (adds rank, group_rows)."""
    return global_rank(df, [(score, False), (key, True)], group_cols)


def rank_members(df: DataFrame, score: str, t: str, y: str, e: str, group_cols: Sequence[str], key: str = KEY) -> DataFrame:
    """Members with arm, outcome and IPW weights, ranked by score; curve and report can share the result."""
    base = df.select(*group_cols, key, score, F.col(t).cast("int").alias("__t"), F.col(y).cast("int").alias("__y"), *ipw_weights(t, y, e))
    return rank_by_score(base, score, group_cols, key)


def _first_cut_covering(rank: Column, n: Column, n_bins: int) -> Column:
    """The least bin i whose cut max(1, rint(i/B * N)) is at least ``rank``."""
    nd = n.cast("double")
    base = F.greatest(F.lit(0), F.floor((rank.cast("double") - 0.5) * F.lit(float(n_bins)) / nd) - 1)
    expr = None
    for j in range(3, -1, -1):
        cand = F.least(base + j, F.lit(n_bins))
        cut = cut_size(cand.cast("double") * F.lit(1.0 / n_bins), n)
        expr = F.when(cut >= rank, cand) if expr is None else F.when(cut >= rank, cand).otherwise(expr)
    first = F.when(rank == 1, F.lit(0)).otherwise(expr)
    return F.coalesce(first, F.lit(n_bins)).cast("int")


def qini_curve(df: DataFrame, score: str = "score", t: str = "t", y: str = "y", e: str = "e",
               group_cols: Sequence[str] = (), n_bins: int = C.QINI_BINS,
               min_weight: float = C.MIN_ARM_WEIGHT, key: str = KEY, ranked: DataFrame | None = None) -> DataFrame:
    """IPW Qini curve at ``n_bins + 1`` points per group.

    For x_i = i * (1/B), n_i = max(1, round-half-even(x_i * N)); saved_i is the IPW
    uplift of the top n_i members times n_i, saved_random_i = overall uplift * N * x_i.
    Columns: group..., bin, x, n, saved, saved_random, plus n0_eff/n1_eff (cumulative
    arm weights), the overall uplift and the group size n_total.
    """
    g = list(group_cols)
    if ranked is None:
        ranked = rank_members(df, score, t, y, e, g, key)
    binned = ranked.select(*g, "group_rows", "__w0", "__w0y", "__w1", "__w1y",
                           _first_cut_covering(F.col("rank"), F.col("group_rows"), n_bins).alias("bin"))
    per_bin = binned.groupBy(*g, "bin").agg(
        F.first("group_rows").alias("group_rows"),
        *[F.sum(c).alias(c) for c in ("__w0", "__w0y", "__w1", "__w1y")])
    return curve_from_bins(per_bin, g, n_bins, min_weight)


def curve_from_bins(per_bin: DataFrame, group_cols: Sequence[str] = (), n_bins: int = C.QINI_BINS, min_weight: float = C.MIN_ARM_WEIGHT) -> DataFrame:
    """The Qini curve from the weight sums of each group's bins; bins without members may be absent."""
    g = list(group_cols)
    groups = per_bin.groupBy(*g).agg(F.max("group_rows").alias("n_total"))
    grid = groups.crossJoin(F.broadcast(per_bin.sparkSession.range(n_bins + 1).select(F.col("id").cast("int").alias("bin"))))
    # grid and per_bin hold (groups x bins) rows: small by construction.
    full = grid.join(per_bin.drop("group_rows"), [*g, "bin"], "left")
    w = Window.partitionBy(*g).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(*g)
    cum = {c: F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(w) for c in ("__w0", "__w0y", "__w1", "__w1y")}
    tot = {c: F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(wall) for c in ("__w0", "__w0y", "__w1", "__w1y")}
    x = F.col("bin").cast("double") * F.lit(1.0 / n_bins)
    n = cut_size(x, F.col("n_total"))
    uplift = uplift_from_sums(cum["__w0"], cum["__w0y"], cum["__w1"], cum["__w1y"], min_weight)
    overall = uplift_from_sums(tot["__w0"], tot["__w0y"], tot["__w1"], tot["__w1y"], min_weight)
    return full.select(
        *g, F.col("bin"), x.alias("x"), n.alias("n"), (uplift * n.cast("double")).alias("saved"),
        (overall * F.col("n_total").cast("double") * x).alias("saved_random"),
        cum["__w0"].alias("n0_eff"), cum["__w1"].alias("n1_eff"), overall.alias("overall_uplift"),
        F.col("n_total"))


def auqc_from_curve(curve: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area between the Qini curve and the random line, raw and normalised.

    auqc = auqc_raw / max(1e-9, |overall_uplift * N|).
    """
    g = list(group_cols)
    w = Window.partitionBy(*g).orderBy("bin")
    d = F.col("saved") - F.col("saved_random")
    with_prev = curve.select(*g, "bin", "x", d.alias("d"), "overall_uplift", "n_total").select(
        "*", F.lag("x").over(w).alias("x0"), F.lag("d").over(w).alias("d0"))
    area = with_prev.groupBy(*g).agg(
        F.sum(F.when(F.col("x0").isNotNull(), (F.col("x") - F.col("x0")) * (F.col("d") + F.col("d0")) / 2.0)
              .otherwise(F.lit(0.0))).alias("auqc_raw"),
        F.first("overall_uplift").alias("overall_uplift"), F.first("n_total").alias("n_total"))
    norm = F.greatest(F.lit(1e-9), F.abs(F.col("overall_uplift") * F.col("n_total").cast("double")))
    return area.select(*g, (F.col("auqc_raw") / norm).alias("auqc"), "auqc_raw", "overall_uplift")


def auqc(df: DataFrame, score: str = "score", t: str = "t", y: str = "y", e: str = "e",
         group_cols: Sequence[str] = (), n_bins: int = C.QINI_BINS, min_weight: float = C.MIN_ARM_WEIGHT) -> DataFrame:
    return auqc_from_curve(qini_curve(df, score, t, y, e, group_cols, n_bins, min_weight), group_cols)


def uplift_report(df: DataFrame, score: str = "score", t: str = "t", y: str = "y", e: str = "e",
                  group_cols: Sequence[str] = (), fractions: Sequence[float] = C.REPORT_FRACTIONS,
                  min_weight: float = C.MIN_ARM_WEIGHT, ranked: DataFrame | None = None) -> DataFrame:
    """Uplift, saves, arm weights and arm-by-outcome counts in the top fraction f, per f.

    The top f holds max(1, round-half-even(f*N)) members; all fractions come from
    one conditional aggregate over the ranked members.
    """
    g = list(group_cols)
    if ranked is None:
        ranked = rank_members(df, score, t, y, e, g)
    aggs = []
    for i, f in enumerate(fractions):
        top = F.col("rank") <= cut_size(F.lit(float(f)), F.col("group_rows"))
        aggs += [
            F.sum(F.when(top, F.col(c)).otherwise(F.lit(0.0))).alias(f"{c}_{i}") for c in ("__w0", "__w0y", "__w1", "__w1y")]
        aggs += [count_where(top & (F.col("__t") == a) & (F.col("__y") == b)).alias(f"n_t{a}y{b}_{i}")
                 for a in (0, 1) for b in (0, 1)]
    sums = ranked.groupBy(*g).agg(F.max("group_rows").alias("n_total"), *aggs)
    return _report(sums, g, fractions, min_weight)


def _report(sums: DataFrame, g: list[str], fractions: Sequence[float], min_weight: float) -> DataFrame:
    """One row per group and fraction from the sums of the members at the top, numbered by fraction."""
    rows = []
    for i, f in enumerate(fractions):
        n = cut_size(F.lit(float(f)), F.col("n_total"))
        up = uplift_from_sums(F.col(f"__w0_{i}"), F.col(f"__w0y_{i}"), F.col(f"__w1_{i}"), F.col(f"__w1y_{i}"),
                              min_weight)
        rows.append(F.struct(
            F.lit(int(round(100 * f))).alias("k_pct"), n.alias("n"), up.alias("uplift"),
            (up * n.cast("double")).alias("saved"), F.col(f"__w0_{i}").alias("n0_eff"),
            F.col(f"__w1_{i}").alias("n1_eff"),
            *[F.col(f"n_t{a}y{b}_{i}").alias(f"n_t{a}y{b}") for a in (0, 1) for b in (0, 1)]))
    return sums.select(*g, F.inline(F.array(*rows)))


def break_even_counts(df: DataFrame, score: str = "score", ratios: Sequence[float] = C.BREAK_EVEN_RATIOS,
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Members whose score is strictly above each cost/value ratio."""
    g = list(group_cols)
    sums = df.groupBy(*g).agg(*[count_where(F.col(score) > F.lit(float(r))).alias(f"n{i}") for i, r in enumerate(ratios)])
    rows = F.array(*[F.struct(F.lit(float(r)).alias("k_ratio"), F.col(f"n{i}").alias("n")) for i, r in enumerate(ratios)])
    return sums.select(*g, F.inline(rows))


def positive_counts(df: DataFrame, score: str = "score", guard: float = C.POSITIVE_GUARD,
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Members with a score above 0 and above the guard."""
    return df.groupBy(*group_cols).agg(count_where(F.col(score) > 0).alias("n_pos"),
                                       count_where(F.col(score) > F.lit(guard)).alias("n_guard"))


def alpha_label(a: float) -> str:
    return f"CHURN_INTENSITY={a}"


def score_variants(df: DataFrame, tau: str = "tau", p0: str = "p0", alphas: Sequence[float] = C.RISK_ALPHAS,
                   add_risk: bool = True, add_random: bool = True, random_k: int = 60,
                   random_model: str = C.MODEL_NAMES[0], seed: int = C.SEED, key: str = KEY,
                   keep: Sequence[str] = (), random_score: str | None = None) -> DataFrame:
    """Targeting scores per member in long form: (key, variant, alpha, score).

    BASE = tau (alpha 0); CHURN_INTENSITY=a = tau * q^a with q = p0 clipped to
    [1e-6, 1 - 1e-6]; RISK_p0 = q; RAND = the seeded normal of (random_k, random_model).
    ``random_k`` may also name a column holding the feature count, and ``random_score`` one holding the draws.
    """
    q = clip(F.col(p0).cast("double"), C.PROB_CLIP, 1 - C.PROB_CLIP)
    t = F.col(tau).cast("double")
    rows = [F.struct(F.lit("BASE").alias("variant"), F.lit(0.0).alias("alpha"), t.alias("score"))]
    rows += [F.struct(F.lit(alpha_label(a)).alias("variant"), F.lit(float(a)).alias("alpha"),
                      (t * F.pow(q, F.lit(float(a)))).alias("score")) for a in alphas]
    if add_risk:
        rows.append(F.struct(F.lit("RISK_p0").alias("variant"), F.lit(None).cast("double").alias("alpha"),
                             q.alias("score")))
    if add_random:
        if random_score:
            z = F.col(random_score)
        elif isinstance(random_k, str):
            h = random_seed(0, random_model, seed)  # seed without the 31*k term
            seed_col = F.lit(h) + F.lit(31) * F.col(random_k)
            z = seeded_normal(seed_col, F.col(key))
        else:
            z = seeded_normal(random_seed(random_k, random_model, seed), F.col(key))
        rows.append(F.struct(F.lit("RAND").alias("variant"), F.lit(None).cast("double").alias("alpha"),
                             z.alias("score")))
    return df.select(key, *keep, F.inline(F.array(*rows)))


SUMS = ("__w0", "__w0y", "__w1", "__w1y")


#: Rows that a task turns into lists together, and members of one group that a task ranks together.
LISTED_TOGETHER, RANKED_TOGETHER = 400_000, 500_000


def score_cells(df: DataFrame, score: str = "score", t: str = "t", y: str = "y", e: str = "e", group_cols: Sequence[str] = (), n_bins: int = C.QINI_BINS,
                fractions: Sequence[float] = C.REPORT_FRACTIONS, ratios: Sequence[float] = (), together: int = RANKED_TOGETHER) -> DataFrame:
    """Members ranked by score and summed up by group, Qini bin and whether they are among each top fraction.

    The curve, the report and all counts follow from this small table, so that members are ranked
    once. ``above`` counts scores over each of ``ratios``. Members travel in lists, one for each group
    and batch. A group of more than ``together`` members is ranked in stretches of its order, each of
    which may add a row to the same cell.
    """
    g, lists = list(group_cols), ["key", "s", "t", "y", "e"]
    kinds = "key array<long>, s array<double>, t array<int>, y array<int>, e array<double>"
    groups = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.select(*g).schema)
    # Greater than any number is NaN, and less than any a missing score.
    value = F.coalesce(F.nanvl(F.col(score).cast("double"), F.lit(float("inf"))), F.lit(float("-inf")))
    rows = df.select(*g, F.lit(0).alias("stretch"), F.col(KEY).alias("key"), value.alias("s"), F.col(t).cast("int").alias("t"), F.col(y).cast("int").alias("y"), F.col(e).cast("double").alias("e"))

    def in_lists(table: pa.Table) -> Iterator[pa.RecordBatch]:
        found = table.group_by([*g, "stretch"], use_threads=False).aggregate([(c, "list") for c in lists])
        yield from found.select([*g, "stretch", *(f"{c}_list" for c in lists)]).rename_columns([*g, "stretch", *lists]).to_batches()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= LISTED_TOGETHER:
                yield from in_lists(pa.Table.from_batches(held))
                held = []
        if held:
            yield from in_lists(pa.Table.from_batches(held))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each list in parts between its group's cuts."""
        for batch in batches:
            for i in range(len(batch)):
                own = {c: batch[c][i].values for c in lists}
                key, s = (own[c].to_numpy(zero_copy_only=False) for c in ("key", "s"))
                stretch = np.zeros(len(s), np.int32)
                for cut in batch["cuts"][i].as_py():
                    stretch += (s < cut["s"]) | ((s == cut["s"]) & (key >= cut["key"]))
                yield from in_lists(pa.table({**{c: pa.repeat(batch[c][i], len(s)) for c in g}, "stretch": stretch, **own}))

    def add_up(part: pa.Table) -> pa.Table:
        key, s, tt, yy, ee = (part[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in lists)
        n, order = part["group_rows"][0].as_py(), np.lexsort((key, -s))
        s, tt, yy, ee = s[order], tt[order], yy[order], ee[order]
        rank = part["before"][0].as_py() + np.arange(1, len(s) + 1)
        size = lambda share: np.maximum(1, np.rint(share * n))
        bins = np.searchsorted(size(np.arange(n_bins + 1) * (1.0 / n_bins)), rank)
        tops = [rank <= size(f) for f in fractions]
        first = np.flatnonzero(np.any([np.diff(v, prepend=-1) != 0 for v in (bins, *(top.astype(int) for top in tops))], axis=0))
        w1, w0 = tt / ee, (1 - tt) / (1 - ee)
        counted = [*((tt == a) & (yy == b) for a in (0, 1) for b in (0, 1)), s > 0, s > C.POSITIVE_GUARD]
        total = lambda v: np.add.reduceat(v, first)
        above = np.column_stack([total((s > r).astype(np.int64)) for r in ratios]) if ratios else np.zeros((len(first), 0), np.int64)
        same = [pa.repeat(part[c][0], len(first)) for c in (*g, "group_rows")]
        return pa.Table.from_arrays(
            [*same, pa.array(bins[first], pa.int32()), *(pa.array(top[first]) for top in tops), *(pa.array(total(np.where(np.isnan(w), 0, w))) for w in (w0, w0 * yy, w1, w1 * yy)),
             *(pa.array(total(c.astype(np.int64))) for c in counted), pa.array(list(above), pa.list_(pa.int64()))], names)

    packed = cut_lineage(rows.mapInArrow(pack, f"{groups}stretch int, {kinds}"))
    largest = packed.groupBy(*g).agg(F.sum(F.size("s")).alias("n")).agg(F.max("n")).first()[0] or 0
    parts = packed
    if largest > together:
        # One in a thousand members of each list tells where to cut.
        some = F.sequence(F.lit(0), F.size("s") - 1, F.lit(1000))
        mark = packed.select(*g, F.explode(F.transform(some, lambda i: F.struct((-F.get("s", i)).alias("lower"), F.get("key", i).alias("key")))).alias("at"))
        tiles = mark.select("*", F.ntile(-(-largest // together)).over(Window.partitionBy(*g).orderBy("at")).alias("tile")).groupBy(*g, "tile").agg(F.min("at").alias("at"))
        cuts = tiles.groupBy(*g).agg(F.collect_list(F.when(F.col("tile") > 1, F.struct((-F.col("at.lower")).alias("s"), F.col("at.key").alias("key")))).alias("cuts"))
        parts = (packed.join(F.broadcast(cuts), g) if g else packed.crossJoin(cuts)).mapInArrow(split, f"{groups}stretch int, {kinds}")
    sizes = parts.groupBy(*g, "stretch").agg(F.sum(F.size("s")).alias("n"))
    earlier = Window.partitionBy(*g).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select(*g, "stretch", F.sum("n").over(Window.partitionBy(*g)).alias("group_rows"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = [*(f"n_t{a}y{b}" for a in (0, 1) for b in (0, 1)), "n_pos", "n_guard"]
    columns = [("group_rows", "long"), ("bin", "int"), *((f"top_{i}", "boolean") for i in range(len(fractions))), *((c, "double") for c in SUMS), *((c, "long") for c in counts), ("above", "array<long>")]
    names = [*g, *(name for name, _ in columns)]
    return parts.join(F.broadcast(places), [*g, "stretch"]).groupBy(*g, "stretch").applyInArrow(add_up, groups + ", ".join(map(" ".join, columns)))


def curve_of_cells(cells: DataFrame, group_cols: Sequence[str] = (), n_bins: int = C.QINI_BINS, min_weight: float = C.MIN_ARM_WEIGHT) -> DataFrame:
    """The Qini curves of ``score_cells``."""
    per_bin = cells.groupBy(*group_cols, "bin").agg(F.first("group_rows").alias("group_rows"), *[F.sum(c).alias(c) for c in SUMS])
    return curve_from_bins(per_bin, group_cols, n_bins, min_weight)


def evaluate_cells(cells: DataFrame, group_cols: Sequence[str] = (), n_bins: int = C.QINI_BINS, fractions: Sequence[float] = C.REPORT_FRACTIONS,
                   min_weight: float = C.MIN_ARM_WEIGHT) -> DataFrame:
    """What ``evaluate_scores`` returns, from the sums of ``score_cells``."""
    g = list(group_cols)
    area = auqc_from_curve(curve_of_cells(cells, g, n_bins, min_weight), g)
    counts = [f"n_t{a}y{b}" for a in (0, 1) for b in (0, 1)]
    tops = [F.sum(F.when(F.col(f"top_{i}"), F.col(c)).otherwise(F.lit(0))).alias(f"{c}_{i}") for i in range(len(fractions)) for c in (*SUMS, *counts)]
    report = _report(cells.groupBy(*g).agg(F.max("group_rows").alias("n_total"), *tops), g, fractions, min_weight)
    wide = report.groupBy(*g).agg(*[
        F.first(F.when(F.col("k_pct") == int(round(100 * f)), F.col(c)), ignorenulls=True).alias(f"{c}{int(round(100 * f))}")
        for f in fractions for c in ("uplift", "saved")])
    pos = cells.groupBy(*g).agg(F.sum("n_pos").alias("n_pos"), F.sum("n_guard").alias("n_guard"))
    if g:
        return area.join(wide, g).join(pos, g)
    return area.crossJoin(wide).crossJoin(pos)


def evaluate_scores(df: DataFrame, score: str = "score", t: str = "t", y: str = "y", e: str = "e",
                    group_cols: Sequence[str] = (), n_bins: int = C.QINI_BINS,
                    fractions: Sequence[float] = C.REPORT_FRACTIONS, min_weight: float = C.MIN_ARM_WEIGHT) -> DataFrame:
    """One row per group: auqc, auqc_raw, overall uplift, uplift and saved at each fraction, n_pos, n_guard."""
    cells = cut_lineage(score_cells(df, score, t, y, e, group_cols, n_bins, fractions))
    return evaluate_cells(cells, group_cols, n_bins, fractions, min_weight)


def variant_leaderboard(variants: DataFrame, outcomes: DataFrame, t: str = "t", y: str = "y", e: str = "e",
                        n_bins: int = C.QINI_BINS, key: str = KEY) -> DataFrame:
    """All score variants evaluated in one plan, positioned by AUQC (ties by variant)."""
    data = variants.join(spread(outcomes.select(key, t, y, e)), key)
    ev = evaluate_scores(data, "score", t, y, e, ["variant"], n_bins)
    w = Window.orderBy(F.desc("auqc"), F.asc("variant"))
    # One row per variant: a global window over a handful of rows.
    return ev.select("variant", F.row_number().over(w).cast("int").alias("position"), "auqc", "auqc_raw",
                     F.col("saved10"), F.col("saved30"))


def marginal_score_curve(df: DataFrame, score: str = "score", key: str = KEY) -> DataFrame:
    """The n-th best score for every n = 1..N."""
    ranked = rank_by_score(df.select(key, score), score)
    return ranked.select(F.col("rank").alias("n"), F.col(score).cast("double").alias("score"))


def doubly_robust_uplift(df: DataFrame, mu0: str = "mu0", mu1: str = "mu1", e: str = "e", t: str = "t",
                         y: str = "y", key: str = KEY) -> DataFrame:
    """Per-member doubly robust churn prevented by contact, and its positive label.

    tau = -[(mu1 - mu0) + t (y - mu1) / e - (1 - t)(y - mu0) / (1 - e)], with mu
    clipped to [1e-5, 1 - 1e-5] and e to [1e-3, 1 - 1e-3].
    """
    m0 = clip(F.col(mu0).cast("double"), 1e-5, 1 - 1e-5)
    m1 = clip(F.col(mu1).cast("double"), 1e-5, 1 - 1e-5)
    ee = clip(F.col(e).cast("double"), 1e-3, 1 - 1e-3)
    tt, yy = F.col(t).cast("double"), F.col(y).cast("double")
    dr = -((m1 - m0) + tt * (yy - m1) / ee - (F.lit(1.0) - tt) * (yy - m0) / (F.lit(1.0) - ee))
    return df.select(key, dr.alias("tau_saved"), F.when(dr > 0, 1).otherwise(0).alias("proxy_label"))


def risk_uplift_quadrants(df: DataFrame, p0: str = "p0", tau: str = "tau", sample_key: str = "__u",
                          sample_size: int = 5000, key: str = KEY) -> DataFrame:
    """Each member against mean risk and zero uplift, with a reproducible plotting sample.

    The sample is the ``sample_size`` members with the smallest ``sample_key``
    (ties by key): a distributed top-k, so only that many ids are broadcast.
    """
    mean = df.agg(F.avg(F.col(p0).cast("double")).alias("__mean_p0"))
    picked = df.orderBy(F.col(sample_key).asc(), F.col(key).asc()).limit(sample_size).select(
        key, F.lit(True).alias("__in"))
    out = df.crossJoin(F.broadcast(mean)).join(F.broadcast(picked), key, "left")
    return out.select(key, F.col(p0).cast("double").alias("p0"), F.col(tau).cast("double").alias("tau"),
                      (F.col(p0) > F.col("__mean_p0")).alias("high_risk"), (F.col(tau) > 0).alias("positive_uplift"),
                      F.coalesce(F.col("__in"), F.lit(False)).alias("in_sample"))
