"""Member-level features that combine blocks: tenure, recency, rates, cross-channel, composites.

These are projections over the member table left-joined with the per-log
aggregates of :mod:`claims`, :mod:`app` and :mod:`web`; no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import date_literal, flag
from . import app as A
from . import claims as CL
from . import web as W


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def tenure_columns(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    """Whole days enrolled at the window start and end, at least 0; null without a signup date."""
    signup = F.col("signup_date")

    def days_to(d):
        return F.when(signup.isNull(), F.lit(None)).otherwise(
            F.greatest(F.datediff(date_literal(d), signup), F.lit(0))).cast("int")

    return [days_to(window.start.date()).alias("tenure_days_at_obs_start"),
            days_to(window.end.date()).alias("days_since_signup")]


def recency_columns(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    app_rec = A.app_recency_column(window)
    web_rec = W.web_recency_column(window)
    return CL.claim_recency_columns(window) + [
        app_rec, web_rec, F.least(app_rec, web_rec).alias("days_since_last_digital")]


def daily_rate_columns(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    days = F.lit(float(window.days))
    return [
        (_n("app_active_days") / days).alias("app_visits_per_day"),
        (_n("total_app_sessions") / days).alias("app_sessions_per_day"),
        (_n("web_active_days") / days).alias("web_visits_per_day"),
        (_n("total_web_visits") / days).alias("web_sessions_per_day"),
    ]


def _digital_recency(window: C.ObservationWindow) -> Column:
    return F.least(A.app_recency_column(window), W.web_recency_column(window))


def cross_channel_columns(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    total = _n("total_app_sessions") + _n("total_web_visits")
    rec = _digital_recency(window)
    channels = (flag(_n("total_claims") > 0) + flag(_n("total_app_sessions") > 0)
                + flag(_n("total_web_visits") > 0))
    return [
        total.alias("total_digital_interactions"),
        channels.cast("int").alias("channels_used"),
        rec.alias("days_since_last_digital"),
        flag(total == 0).alias("digital_nonuser"),
        flag(rec >= C.DISENGAGED_DAYS).alias("recently_disengaged"),
    ]


def composite_columns(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    """Clinical cohort, activity-over-tenure recency score and risk proxy.

    ``rfm_norm`` is null without a signup date, and when the last digital event
    is one day past the window end (a zero divisor).
    """
    comorbidity = None
    for _, name in C.PRIORITY_CODES:
        v = F.coalesce(F.col(name), F.lit(0))
        comorbidity = v if comorbidity is None else comorbidity + v
    volume = (_n("total_app_sessions") + _n("total_web_visits") + _n("total_claims")).cast("double")
    tenure = tenure_columns(window)[0]
    rec = _digital_recency(window)
    rfm = F.when(F.col("signup_date").isNull(), F.lit(None)).otherwise(
        F.try_divide(F.try_divide(volume, F.greatest(tenure, F.lit(1)).cast("double")),
                     (F.lit(1) + rec).cast("double")))
    health_ratio = W.health_split_columns()[2]
    return [
        F.least(comorbidity, F.lit(2)).cast("int").alias("clinical_cohort"),
        rfm.alias("rfm_norm"),
        (comorbidity.cast("double") * health_ratio).alias("risk_uplift_proxy"),
    ]
