"""App-session features: one aggregate over the app log per member.

A row is a session: repeated rows and null timestamps count as sessions; null
timestamps fall in no period and no day. Events outside the window are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import count_where, flag, floor_days_between, safe_ratio, ts_literal, with_sentinel


def app_aggregates(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    ts = F.col("timestamp")
    split = ts_literal(window.split)
    return [
        F.count(F.lit(1)).alias("total_app_sessions"),
        F.count_distinct(F.to_date(ts)).alias("app_active_days"),
        F.max(ts).alias("last_app_ts"),
        count_where(F.hour(ts).isin(*C.NIGHT_HOURS)).alias("app_night_sessions"),
        count_where(ts < split).alias("app_early_sessions"),
        count_where(ts >= split).alias("app_late_sessions"),
    ]


def app_per_member(app: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return app.groupBy("member_id").agg(*app_aggregates(window))


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def app_summary_columns() -> list[Column]:
    return [
        _n("total_app_sessions").alias("total_app_sessions"),
        _n("app_active_days").alias("app_active_days"),
        F.col("last_app_ts"),
        safe_ratio(_n("total_app_sessions"), _n("app_active_days")).alias("sessions_per_active_day"),
        flag(_n("total_app_sessions") > 0).alias("has_app_usage"),
    ]


def night_columns() -> list[Column]:
    return [_n("app_night_sessions").alias("app_night_sessions")]


def period_columns() -> list[Column]:
    early, late = _n("app_early_sessions"), _n("app_late_sessions")
    return [
        early.alias("app_early_sessions"),
        late.alias("app_late_sessions"),
        flag((early > 0) & (late > 0)).alias("app_active_both_periods"),
        (late - early).alias("app_late_minus_early"),
    ]


def app_recency_column(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> Column:
    return with_sentinel(floor_days_between("last_app_ts", window.end), C.RECENCY_SENTINEL).alias(
        "days_since_last_app_session")


def _attach(members: DataFrame, per_member: DataFrame, columns: list[Column]) -> DataFrame:
    return members.select("member_id").join(per_member, "member_id", "left").select("member_id", *columns)


def app_summary(members: DataFrame, app: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, app_per_member(app, window), app_summary_columns())


def night_sessions(members: DataFrame, app: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, app_per_member(app, window), night_columns())


def period_split(members: DataFrame, app: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, app_per_member(app, window), period_columns())
