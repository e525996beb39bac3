"""Claims features: one aggregate over deduplicated claims per member.

Each feature block exposes its aggregate expressions and its final projections
separately, so the wide feature table computes every claims feature in a single
``groupBy`` (one shared scan) while each block can also run on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import count_where, date_literal, days_between_dates, flag, with_sentinel

CLAIM_KEYS = ["member_id", "icd_code", "diagnosis_date"]


def dedup_claims(claims: DataFrame) -> DataFrame:
    """One row per (member, code, date); null equals null, codes compare as stored."""
    return claims.select(*CLAIM_KEYS).dropDuplicates(CLAIM_KEYS)


def code_hierarchy_columns(code: Column) -> tuple[Column, Column, Column]:
    """(dotless code, first three dotless characters, first character) of a code."""
    nodot = F.replace(code, F.lit("."), F.lit(""))
    return nodot, F.substring(nodot, 1, 3), F.substring(code, 1, 1)


def code_hierarchy(claims: DataFrame) -> DataFrame:
    """Each distinct diagnosis code with its dotless form, family and chapter."""
    codes = claims.select("icd_code").distinct()
    nodot, fam3, fam1 = code_hierarchy_columns(F.col("icd_code"))
    return codes.select("icd_code", nodot.alias("code_nodot"), fam3.alias("family3"), fam1.alias("family1"))


def claims_aggregates(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    code = F.col("icd_code")
    day = F.col("diagnosis_date")
    nodot, fam3, fam1 = code_hierarchy_columns(code)
    end = window.end
    aggs = [
        F.count(F.lit(1)).alias("total_claims"),
        F.count_distinct(code).alias("unique_icd_count"),
        F.count_distinct(day).alias("active_claim_days"),
        F.min(day).alias("first_claim_date"),
        F.max(day).alias("last_claim_date"),
        F.count_distinct(fam1).alias("unique_icd_family1"),
        F.count_distinct(fam3).alias("unique_icd_family3"),
    ]
    aggs += [F.max(flag(code == F.lit(c))).alias(name) for c, name in C.PRIORITY_CODES]
    for days in C.TRAILING_CLAIM_DAYS:
        cutoff = date_literal((end - dt.timedelta(days=days)).date())
        aggs.append(count_where(day >= cutoff).alias(f"claims_last_{days}d"))
    for name, prefixes, _ in C.CODE_GROUPS:
        hit = None
        for p in prefixes:
            term = nodot.startswith(p)
            hit = term if hit is None else (hit | term)
        aggs.append(count_where(hit).alias(name))
    return aggs


def _zero(name: str, kind: str = "long") -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)


def claims_summary_columns() -> list[Column]:
    return [_zero("total_claims"), _zero("unique_icd_count"), _zero("active_claim_days"),
            F.col("first_claim_date"), F.col("last_claim_date"),
            flag(F.coalesce(F.col("total_claims"), F.lit(0)) > 0).alias("has_any_claims")]


def priority_flag_columns() -> list[Column]:
    names = [name for _, name in C.PRIORITY_CODES]
    score = None
    for n in names:
        v = F.coalesce(F.col(n), F.lit(0))
        score = v if score is None else score + v
    return [_zero(n, "int") for n in names] + [score.cast("int").alias("comorbidity_score")]


def trailing_columns() -> list[Column]:
    return [_zero(f"claims_last_{d}d") for d in C.TRAILING_CLAIM_DAYS]


def code_group_columns() -> list[Column]:
    severity = None
    for name, _, weight in C.CODE_GROUPS:
        term = F.coalesce(F.col(name), F.lit(0)) * F.lit(weight)
        severity = term if severity is None else severity + term
    return [_zero(name) for name, _, _ in C.CODE_GROUPS] + [severity.cast("double").alias("claims_severity")]


def family_columns() -> list[Column]:
    return [_zero("unique_icd_family1"), _zero("unique_icd_family3")]


def claim_recency_columns(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    s = C.RECENCY_SENTINEL
    return [
        with_sentinel(days_between_dates("last_claim_date", window.end.date()), s).alias("days_since_last_claim"),
        with_sentinel(days_between_dates("first_claim_date", window.end.date()), s).alias("days_since_first_claim"),
    ]


def claims_per_member(claims: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    """All claims aggregates per member id (orphans included; joins drop them)."""
    return dedup_claims(claims).groupBy("member_id").agg(*claims_aggregates(window))


def _attach(members: DataFrame, per_member: DataFrame, columns: list[Column]) -> DataFrame:
    return members.select("member_id").join(per_member, "member_id", "left").select("member_id", *columns)


def claims_summary(members: DataFrame, claims: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, claims_per_member(claims, window), claims_summary_columns())


def priority_code_flags(members: DataFrame, claims: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, claims_per_member(claims, window), priority_flag_columns())


def trailing_window_counts(members: DataFrame, claims: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, claims_per_member(claims, window), trailing_columns())


def code_group_counts(members: DataFrame, claims: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, claims_per_member(claims, window), code_group_columns())


def code_family_diversity(members: DataFrame, claims: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, claims_per_member(claims, window), family_columns())
