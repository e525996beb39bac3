"""Portal-visit features: one aggregate over the web log per member.

URL structure, health-content and topic keyword hits are evaluated per row as
built-in expressions and folded into the same ``groupBy``, so the web log (the
largest table, with one shared account holding a large share of rows) is
scanned and shuffled once; partial aggregation absorbs the hot account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import count_where, flag, floor_days_between, safe_ratio, ts_literal, with_sentinel
from ..functions.text import contains_any, title_key, url_parts


def url_structure(web: DataFrame) -> DataFrame:
    """Each distinct visited URL (null is one row) with its domain, path depth and length."""
    urls = web.select("url").distinct()
    domain, depth, length = url_parts(F.col("url"))
    return urls.select("url", domain.alias("url_domain"), depth.alias("url_path_depth"), length.alias("url_len"))


def prepared_visits(web: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    """One projection that evaluates every per-row expression once (URL parts, keyword hits).

    The aggregate below then reads plain columns, so Spark's expansion of the
    distinct counts copies values instead of re-running regexes and keyword scans.
    """
    ts = F.col("timestamp")
    title = F.col("title")
    domain, depth, length = url_parts(F.col("url"))
    health = contains_any(title, C.HEALTH_KEYWORDS)
    topics = [contains_any(title, words).alias(f"__topic_{topic}") for topic, words in C.TOPIC_KEYWORDS]
    return web.select("member_id", ts.alias("timestamp"), F.to_date(ts).alias("__day"),
                      title_key(title).alias("__title"), F.col("url"), domain.alias("__domain"),
                      depth.cast("double").alias("__depth"), length.cast("double").alias("__len"),
                      health.alias("__health"), (ts < ts_literal(window.split)).alias("__early"),
                      (ts >= ts_literal(window.split)).alias("__late"), *topics)


def web_aggregates(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> list[Column]:
    """Per-member aggregates over :func:`prepared_visits` columns."""
    health = F.col("__health")
    aggs = [
        F.count(F.lit(1)).alias("total_web_visits"),
        F.count_distinct("__day").alias("web_active_days"),
        F.count_distinct("__title").alias("unique_titles_visited"),
        F.count_distinct(F.col("url")).alias("unique_urls_visited"),
        F.count_distinct("__domain").alias("unique_domains"),
        F.avg("__depth").alias("avg_url_depth"),
        F.avg("__len").alias("avg_url_len"),
        F.max("timestamp").alias("last_web_ts"),
        count_where(health).alias("web_health_visits"),
        count_where(health & F.col("__early")).alias("web_health_early"),
        count_where(health & F.col("__late")).alias("web_health_late"),
    ]
    aggs += [count_where(F.col(f"__topic_{topic}")).alias(f"web_{topic}_visits") for topic, _ in C.TOPIC_KEYWORDS]
    return aggs


def web_per_member(web: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return prepared_visits(web, window).groupBy("member_id").agg(*web_aggregates(window))


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def _d(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0)).cast("double")


def web_summary_columns() -> list[Column]:
    return [
        _n("total_web_visits").alias("total_web_visits"),
        _n("web_active_days").alias("web_active_days"),
        _n("unique_titles_visited").alias("unique_titles_visited"),
        _n("unique_urls_visited").alias("unique_urls_visited"),
        _n("unique_domains").alias("unique_domains"),
        _d("avg_url_depth").alias("avg_url_depth"),
        _d("avg_url_len").alias("avg_url_len"),
        F.col("last_web_ts"),
        flag(_n("total_web_visits") > 0).alias("has_web_usage"),
    ]


def health_split_columns() -> list[Column]:
    total, health = _n("total_web_visits"), _n("web_health_visits")
    return [
        health.alias("web_health_visits"),
        (total - health).alias("web_other_visits"),
        safe_ratio(health, total).alias("web_health_ratio"),
        safe_ratio(total - health, total).alias("web_other_ratio"),
    ]


def health_trend_columns() -> list[Column]:
    early, late = _n("web_health_early"), _n("web_health_late")
    return [early.alias("web_health_early"), late.alias("web_health_late"),
            (late - early).alias("web_health_late_minus_early")]


def topic_columns() -> list[Column]:
    names = [f"web_{topic}_visits" for topic, _ in C.TOPIC_KEYWORDS]
    total = None
    for n in names:
        total = _n(n) if total is None else total + _n(n)
    return [_n(n).alias(n) for n in names] + [total.alias("topic_engagement")]


def web_recency_column(window: C.ObservationWindow = C.DEFAULT_WINDOW) -> Column:
    return with_sentinel(floor_days_between("last_web_ts", window.end), C.RECENCY_SENTINEL).alias(
        "days_since_last_web_visit")


def _attach(members: DataFrame, per_member: DataFrame, columns: list[Column]) -> DataFrame:
    return members.select("member_id").join(per_member, "member_id", "left").select("member_id", *columns)


def web_summary(members: DataFrame, web: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, web_per_member(web, window), web_summary_columns())


def health_content_split(members: DataFrame, web: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, web_per_member(web, window), health_split_columns())


def health_content_trend(members: DataFrame, web: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, web_per_member(web, window), health_trend_columns())


def topic_engagement(members: DataFrame, web: DataFrame, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    return _attach(members, web_per_member(web, window), topic_columns())
