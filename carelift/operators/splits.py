"""Reproducible, stratified member splits and seeded random baselines.

Every assignment is a function of the member key: members are ordered inside
their stratum by a salted hash of the key (ties by key) and cut by position.
Positions come from the distributed ranking, so a stratum holding a third of
all members is still ranked across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.hashing import random_seed, seeded_normal, unit_hash
from ..session import spread
from .ranking import global_rank

KEY = "member_id"


def outcome_stratum(churn: str = "churn", outreach: str = "outreach") -> Column:
    """2 * churn + outreach: the four label-by-arm cells."""
    return (F.lit(2) * F.col(churn).cast("int") + F.col(outreach).cast("int")).cast("int")


def stratified_positions(df: DataFrame, stratum: Column, salt: str, key: str = KEY) -> DataFrame:
    """Adds ``stratum``, ``pos`` (1-based position by u(salt) then key) and ``stratum_rows``."""
    staged = df.select("*", stratum.alias("stratum"), unit_hash(salt, F.col(key)).alias("__u"))
    ranked = global_rank(staged, [("__u", True), (key, True)], ["stratum"], rank_col="pos")
    return ranked.drop("__u").withColumnRenamed("group_rows", "stratum_rows")


def holdout_split(df: DataFrame, stratum: Column, share: float = C.HOLDOUT_SHARE, salt: str = "h",
                  key: str = KEY) -> DataFrame:
    """Adds ``split_name``: the first round-half-even(share * n_s) of each stratum are 'holdout'."""
    ranked = stratified_positions(df, stratum, salt, key)
    cut = F.rint(F.lit(float(share)) * F.col("stratum_rows").cast("double"))
    split = F.when(F.col("pos") <= cut, F.lit("holdout")).otherwise(F.lit("train"))
    return ranked.select(*df.columns, "stratum", split.alias("split_name"))


def stratified_holdout(members: DataFrame, share: float = C.HOLDOUT_SHARE, key: str = KEY) -> DataFrame:
    """member_id, stratum (2*churn + outreach), split_name ('train' or 'holdout')."""
    out = holdout_split(members.select(key, "churn", "outreach"), outcome_stratum(), share, "h", key)
    return out.select(key, "stratum", "split_name")


def stratified_folds(members: DataFrame, n_folds: int = C.N_FOLDS, key: str = KEY) -> DataFrame:
    """member_id, outcome_fold (by 2*churn + outreach, salt 'f'), propensity_fold (by outreach, salt 'g').

    Fold = (position - 1) mod n_folds, so fold sizes in a stratum differ by at most one.
    """
    base = members.select(key, "churn", "outreach")
    outcome = stratified_positions(base, outcome_stratum(), "f", key).select(
        key, ((F.col("pos") - 1) % n_folds).cast("int").alias("outcome_fold"))
    propensity = stratified_positions(base, F.col("outreach").cast("int"), "g", key).select(
        key, ((F.col("pos") - 1) % n_folds).cast("int").alias("propensity_fold"))
    return outcome.join(spread(propensity), key).select(key, "outcome_fold", "propensity_fold")


def seeded_random_scores(members: DataFrame, feature_counts: Sequence[int] = C.FEATURE_COUNTS,
                         models: Sequence[str] = C.MODEL_NAMES, base_seed: int = C.SEED, key: str = KEY) -> DataFrame:
    """One standard normal draw ``z`` per (member, k, model), seeded by the grid configuration.

    Rows that have their ``k`` and ``model`` already stay as they are and get the draw of these.
    """
    if not {"k", "model"} <= set(members.columns):
        configs = [F.struct(F.lit(int(k)).alias("k"), F.lit(m).alias("model")) for k in feature_counts for m in models]
        members = members.select(key, F.inline(F.array(*configs)))
    seeds = F.create_map(*[v for m in models for v in (F.lit(m), F.lit(random_seed(0, m, base_seed)))])
    return members.withColumn("z", seeded_normal(F.element_at(seeds, F.col("model")) + 31 * F.col("k"), F.col(key)))
