"""Title vocabulary, per-member title counts and concentration measures.

The vocabulary is fitted once on the training web log and reused for scoring,
so feature columns and the vocabulary size V do not shift between cohorts.
Counts stay in long form (member, title, visits); only the wide feature table
pivots them, into a bounded number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.text import title_key, title_slug
from ..session import cut_lineage


def title_vocabulary(web: DataFrame) -> DataFrame:
    """Every distinct title ('' for null) with its slug and a collision-free column name.

    Slugs equal ignoring case collide; in code-point order of the title the first
    keeps its slug and the k-th gets ``slug_k``.
    """
    titles = web.select(title_key("title").alias("title")).distinct()
    base = titles.withColumn("base_slug", title_slug("title"))
    # The vocabulary is one row per distinct title; its collision groups are tiny.
    w = Window.partitionBy(F.lower("base_slug")).orderBy("title")
    ranked = base.withColumn("k", F.row_number().over(w))
    slug = F.when(F.col("k") == 1, F.col("base_slug")).otherwise(
        F.concat(F.col("base_slug"), F.lit("_"), F.col("k").cast("string")))
    return ranked.select("title", slug.alias("slug"),
                         F.concat(F.lit(C.TITLE_COUNT_PREFIX), slug).alias("column_name"))


@dataclass(frozen=True)
class TitleVocabulary:
    """A fitted vocabulary: ``table`` (title, idx) has every title and the place of its count column.

    With more titles than columns, the least visited ones share columns by a hash, and ``exact`` is false.
    """

    table: DataFrame
    size: int
    slugs: tuple[str, ...]
    exact: bool

    def columns(self, prefix: str = C.TITLE_COUNT_PREFIX) -> list[str]:
        return [prefix + s for s in self.slugs]


def fit_title_vocabulary(web: DataFrame, max_columns: int = C.MAX_TITLE_COLUMNS) -> TitleVocabulary:
    """Fit the vocabulary on ``web``, which has one row per visit, or counts of them in ``visits``.

    The most visited titles have a column of their own at every size. If there are too many
    titles, the others share one in twenty of the columns. Only titles with their own column
    reach the driver, at most ``max_columns`` of them.
    """
    vocab = cut_lineage(title_vocabulary(web))
    size = vocab.count()
    if size > max_columns:
        groups = max(1, max_columns // 20)
        own = max_columns - groups
        visits = web.groupBy(title_key("title").alias("title")).agg((F.sum("visits") if "visits" in web.columns else F.count(F.lit(1))).alias("visits"))
        top = sorted((r["title"], r["slug"]) for r in vocab.join(visits, "title").orderBy(F.desc("visits"), "title").limit(own).collect())
        places = web.sparkSession.createDataFrame([(title, i) for i, (title, _) in enumerate(top)], "title string, place int")
        shared = F.pmod(F.xxhash64("title"), F.lit(groups)).cast("int") + own
        table = cut_lineage(vocab.join(places, "title", "left").select("title", F.coalesce("place", shared).alias("idx")))
        slugs, name = [slug for _, slug in top], "group"
        while {f"{name}_{i}" for i in range(groups)} & {slug.lower() for slug in slugs}:
            name += "_"
        return TitleVocabulary(table, size, (*slugs, *(f"{name}_{i}" for i in range(groups))), False)
    rows = [(r["title"], i, r["slug"]) for i, r in enumerate(vocab.orderBy("title").collect())]
    table = web.sparkSession.createDataFrame([r[:2] for r in rows], "title string, idx int")
    return TitleVocabulary(table, size, tuple(r[2] for r in rows), True)


def title_visits(web: DataFrame) -> DataFrame:
    """Visits per (member, title) for every id in the log."""
    return web.groupBy("member_id", title_key("title").alias("title")).agg(F.count(F.lit(1)).alias("visits"))


def title_counts(members: DataFrame, web: DataFrame) -> DataFrame:
    """Visits per (member, title) with at least one visit, for the given members."""
    return title_visits(web).join(members.select("member_id"), "member_id", "left_semi")


def title_ratios(members: DataFrame, web: DataFrame) -> DataFrame:
    """Each member's share of visits per title; a member's shares sum to 1."""
    counts = title_counts(members, web)
    w = Window.partitionBy("member_id")
    # Each member's window holds at most one row per title of the vocabulary.
    total = F.sum("visits").over(w)
    return counts.select("member_id", "title", (F.col("visits") / total.cast("double")).alias("title_ratio"))


def _concentration(c: Column, vocab_size: int) -> list[Column]:
    """Entropy, normalised entropy, top-1/top-3 shares and Gini from an ascending array of counts.

    Zero counts are implicit: with m non-zero titles out of V, the i-th smallest non-zero count
    has rank V - m + i among all V ascending counts.
    """
    V = float(vocab_size)
    T = F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x)
    m = F.size(c)
    entropy = -F.aggregate(c, F.lit(0.0), lambda acc, x: acc + (x / T) * F.log(x / T))
    top1 = F.element_at(c, -1) / T
    top3 = F.aggregate(F.slice(F.reverse(c), 1, 3), F.lit(0.0), lambda acc, x: acc + x) / T
    ranked_sum = F.aggregate(
        F.transform(c, lambda x, i: (F.lit(V) - m + i + 1) * x), F.lit(0.0), lambda acc, x: acc + x)
    gini = F.lit(2.0) * ranked_sum / (F.lit(V) * T) - F.lit((V + 1.0) / V if V > 0 else 0.0)
    ent_norm = entropy / F.lit(math.log(V)) if V > 1 else F.lit(0.0)
    values = (entropy + F.lit(0.0), ent_norm + F.lit(0.0), top1, top3 if V >= 3 else top1, gini)
    return [value.alias(name) for value, name in zip(values, CONCENTRATION_COLUMNS)]


def concentration_per_member(counts: DataFrame, vocab_size: int) -> DataFrame:
    """How concentrated each member's visits are. ``counts`` must be restricted to vocabulary titles."""
    per = counts.groupBy("member_id").agg(F.sort_array(F.collect_list(F.col("visits").cast("double"))).alias("c"))
    return per.select("member_id", *_concentration(F.col("c"), vocab_size))


CONCENTRATION_COLUMNS = ("web_title_entropy", "web_title_entropy_norm", "web_title_top1_share",
                         "web_title_top3_share", "web_title_gini")


def title_concentration(members: DataFrame, web: DataFrame) -> DataFrame:
    """Concentration of each member's visits over all titles of the log, however many."""
    per = concentration_per_member(title_counts(members, web), title_vocabulary(web).count())
    return members.select("member_id").join(per, "member_id", "left").select(
        "member_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CONCENTRATION_COLUMNS])


def _by_place(size: int) -> Callable[..., Column]:
    """Sums of visits at each of ``size`` places, from the place and the visits of every title."""

    @F.arrow_udf("array<double>")
    def fill(places: pa.Array, visits: pa.Array) -> pa.Array:
        start = np.repeat(np.arange(len(places)) * size, places.value_lengths().to_numpy(zero_copy_only=False))
        sums = np.bincount(start + places.flatten().to_numpy(zero_copy_only=False), visits.flatten().to_numpy(zero_copy_only=False), len(places) * size)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * size, pa.int32()), pa.array(sums))

    return fill


def title_vectors(counts: DataFrame, vocab: TitleVocabulary) -> DataFrame:
    """One row per member: ``titles``, the counts of all titles in the vocabulary's order, and the concentration columns.

    ``counts`` has the ``idx`` of each title. Titles may share a place; the map
    ``web_title_counts`` then holds each title's own count besides.
    """
    entry = F.struct(F.col("visits").cast("double").alias("visits"), "idx", "title")
    per = counts.groupBy("member_id").agg(F.sort_array(F.collect_list(entry)).alias("own"), F.sum("visits").alias("total_title_visits"))
    own = [] if vocab.exact else [F.map_from_entries(F.transform("own", lambda x: F.struct(x["title"], x["visits"].cast("long")))).alias("web_title_counts")]
    at, visits = (F.transform("own", lambda x: x[name]).alias(to) for name, to in (("idx", "at"), ("visits", "visits")))
    per = per.select("member_id", "total_title_visits", at, visits, *own)
    titles = _by_place(len(vocab.slugs))("at", "visits") if vocab.slugs else F.array().cast("array<double>")
    return per.select("member_id", "total_title_visits", titles.alias("titles"), *(["web_title_counts"] if own else []), *_concentration(F.col("visits"), vocab.size))


def title_columns(vocab: TitleVocabulary, ratios: bool = False) -> list[Column]:
    """One column for each place of ``titles``, 0 without any visit: counts, or shares of all the member's visits."""
    share = lambda v: F.coalesce(v / F.col("total_title_visits") if ratios else v.cast("long"), F.lit(0.0 if ratios else 0))
    columns = [share(F.get("titles", F.lit(i))).alias(name) for i, name in enumerate(vocab.columns(C.TITLE_RATIO_PREFIX if ratios else C.TITLE_COUNT_PREFIX))]
    own = F.transform_values("web_title_counts", lambda _, v: v / F.col("total_title_visits")).alias("web_title_counts") if ratios else F.col("web_title_counts")
    return columns if vocab.exact else [*columns, own]
