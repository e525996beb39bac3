"""Feature jobs: logs to member features.

Plan shape: scan -> project -> partial aggregate -> shuffle on member_id ->
final aggregate, once per log, then left joins onto the member table. Members
without activity stay; events of unknown members drop out at the join. Every
job function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import app as A
from ..operators import claims as CL
from ..operators import composite as X
from ..operators import titles as TT
from ..operators import web as W
from ..session import cut_lineage, spread
from ..sources.tables import Cohort, read_scoring, read_training

MEMBER_COLUMNS = ("member_id", "signup_date", "churn", "outreach")


def activity(members: DataFrame, app: DataFrame | None = None, web: DataFrame | None = None,
             claims: DataFrame | None = None, window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    """Members left-joined with the per-member aggregates of the given logs (all on member_id)."""
    out = members
    if claims is not None:
        out = out.join(spread(CL.claims_per_member(claims, window)), "member_id", "left")
    if app is not None:
        out = out.join(spread(A.app_per_member(app, window)), "member_id", "left")
    if web is not None:
        out = out.join(spread(W.web_per_member(web, window)), "member_id", "left")
    return out


def claims_block(window: C.ObservationWindow = C.DEFAULT_WINDOW):
    return (CL.claims_summary_columns()[:5]
            + CL.priority_flag_columns()[:3] + CL.claims_summary_columns()[5:] + CL.priority_flag_columns()[3:]
            + CL.claim_recency_columns(window) + CL.trailing_columns() + CL.code_group_columns()
            + CL.family_columns())


def app_block(window: C.ObservationWindow = C.DEFAULT_WINDOW):
    summary = A.app_summary_columns()
    period = A.period_columns()
    return ([summary[0], summary[1]] + A.night_columns() + period[:3] + [summary[4], summary[3]]
            + [A.app_recency_column(window)])


def rate_block(window: C.ObservationWindow = C.DEFAULT_WINDOW):
    return X.daily_rate_columns(window) + [A.period_columns()[3]]


def web_block(window: C.ObservationWindow = C.DEFAULT_WINDOW):
    s = W.web_summary_columns()
    return (s[:7] + [s[8], W.web_recency_column(window)] + W.health_split_columns() + W.health_trend_columns())


def composite_block(window: C.ObservationWindow = C.DEFAULT_WINDOW):
    return (X.composite_columns(window) + [X.tenure_columns(window)[1]] + W.topic_columns())


def check_web_mode(mode: str) -> str:
    if mode not in C.WEB_MODES:
        raise ValueError(f"unknown web mode {mode!r}; expected one of {', '.join(C.WEB_MODES)}")
    return mode


def build_member_features(cohort: Cohort, mode: str = "counts+conc", vocab: TT.TitleVocabulary | None = None,
                          window: C.ObservationWindow = C.DEFAULT_WINDOW) -> DataFrame:
    """One wide feature row per member of ``cohort.members``.

    ``vocab`` is the title vocabulary fitted on training data; when absent it is
    fitted on ``cohort.web`` (the training case). Extra member columns pass through.
    """
    check_web_mode(mode)
    members = cohort.members
    extra = [c for c in members.columns if c not in MEMBER_COLUMNS]
    keep = [F.col(c) for c in MEMBER_COLUMNS if c in members.columns] + [F.col(f"`{c}`") for c in extra]
    joined = activity(members, cohort.app, cohort.web, cohort.claims, window)
    columns = (keep + [X.tenure_columns(window)[0]] + claims_block(window) + app_block(window)
               + rate_block(window) + web_block(window))
    tail = X.cross_channel_columns(window) + composite_block(window)
    base = joined.select(*columns, *tail)
    if mode == "agg_only":
        return base
    # Vocabulary, count columns and concentration all come from these visits per member and title.
    visits = cut_lineage(TT.title_visits(cohort.web))
    vocab = vocab or TT.fit_title_vocabulary(visits)
    # Titles outside the vocabulary count only in totals.
    counts = visits.join(spread(members.select("member_id")), "member_id", "left_semi").join(vocab.table, "title")
    ratios, conc = mode == "ratios", TT.CONCENTRATION_COLUMNS if mode == "counts+conc" else ()
    out = base.join(spread(TT.title_vectors(counts, vocab)), "member_id", "left")
    return out.select(*[F.col(f"`{c}`") for c in base.columns[:len(columns)]], *TT.title_columns(vocab, ratios),
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in conc], *[F.col(f"`{c}`") for c in base.columns[len(columns):]])


def _training(spark: SparkSession, data_dir: str) -> Cohort:
    return read_training(spark, data_dir)


# ---- jobs: one per per-member feature block -------------------------------------------------

def app_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """App sessions, active days, last session, sessions per active day and a usage flag."""
    c = _training(spark, data_dir)
    return A.app_summary(c.members, c.app)


def night_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """App sessions started between 22:00 and 05:59."""
    c = _training(spark, data_dir)
    return A.night_sessions(c.members, c.app)


def period_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """App sessions before and after the first week of the window, and the change."""
    c = _training(spark, data_dir)
    return A.period_split(c.members, c.app)


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days and events per window day, app and web."""
    c = _training(spark, data_dir)
    return activity(c.members.select("member_id"), app=c.app, web=c.web).select(
        "member_id", *X.daily_rate_columns())


def url_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain, path depth and length of every distinct visited URL."""
    return W.url_structure(_training(spark, data_dir).web)


def web_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web visits, active days, distinct titles/URLs/domains, URL shape, last visit, usage flag."""
    c = _training(spark, data_dir)
    return W.web_summary(c.members, c.web)


def cross_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total digital interactions, channels used, digital recency and disengagement flags."""
    c = _training(spark, data_dir)
    return activity(c.members.select("member_id"), c.app, c.web, c.claims).select(
        "member_id", *X.cross_channel_columns())


def member_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days enrolled at the window start and end."""
    m = _training(spark, data_dir).members
    return m.select("member_id", *X.tenure_columns())


def member_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the last/first claim, last session and last visit to the window end (999 if none)."""
    c = _training(spark, data_dir)
    return activity(c.members.select("member_id"), c.app, c.web, c.claims).select(
        "member_id", *X.recency_columns())


def code_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dotless form, three-character family and chapter of every distinct diagnosis code."""
    return CL.code_hierarchy(_training(spark, data_dir).claims)


def claims_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with repeats removed: one row per member, code and date."""
    return CL.dedup_claims(_training(spark, data_dir).claims)


def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return CL.claims_summary(c.members, c.claims)


def priority_code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return CL.priority_code_flags(c.members, c.claims)


def trailing_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return CL.trailing_window_counts(c.members, c.claims)


def code_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return CL.code_group_counts(c.members, c.claims)


def code_family_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return CL.code_family_diversity(c.members, c.claims)


def clinical_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical cohort, activity-over-tenure recency score and comorbidity times health share."""
    c = _training(spark, data_dir)
    return activity(c.members, c.app, c.web, c.claims).select("member_id", *X.composite_columns())


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.title_vocabulary(_training(spark, data_dir).web)


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return TT.title_counts(c.members, c.web)


def title_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return TT.title_ratios(c.members, c.web)


def title_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return TT.title_concentration(c.members, c.web)


def health_content_split(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return W.health_content_split(c.members, c.web)


def health_content_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return W.health_content_trend(c.members, c.web)


def topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _training(spark, data_dir)
    return W.topic_engagement(c.members, c.web)


def member_features(spark: SparkSession, data_dir: str, mode: str = "counts+conc") -> DataFrame:
    """The wide training feature table (default mode counts+conc)."""
    return build_member_features(_training(spark, data_dir), mode)


def scoring_features(spark: SparkSession, data_dir: str, mode: str = "counts+conc") -> DataFrame:
    """Wide feature rows for the cleaned scoring cohort, with the training title vocabulary.

    A member id that occurs several times in the scoring member table is featurised once
    (its first signup date and plan by id order of the rows kept).
    """
    train = _training(spark, data_dir)
    vocab = TT.fit_title_vocabulary(train.web)
    scoring = read_scoring(spark, data_dir)
    return build_member_features(distinct_members(scoring), mode, vocab)


def distinct_members(cohort: Cohort) -> Cohort:
    """The cohort with one member row per id: the least signup date and plan among repeats."""
    m = cohort.members
    extra = [c for c in m.columns if c not in ("member_id", "signup_date")]
    one = m.groupBy("member_id").agg(F.min("signup_date").alias("signup_date"),
                                     *[F.min(F.col(f"`{c}`")).alias(c) for c in extra])
    return Cohort(one, cohort.app, cohort.web, cohort.claims)


WEB_BASE_COLUMNS = (
    "total_web_visits", "web_active_days", "unique_titles_visited", "unique_urls_visited", "unique_domains",
    "avg_url_depth", "avg_url_len", "has_web_usage", "days_since_last_web_visit", "web_health_visits",
    "web_other_visits", "web_health_ratio", "web_other_ratio", "web_health_early", "web_health_late",
    "web_health_late_minus_early",
)


def web_mode_columns(mode: str, vocab: TT.TitleVocabulary) -> list[str]:
    """The web columns the wide table keeps in ``mode``."""
    check_web_mode(mode)
    cols = list(WEB_BASE_COLUMNS)
    if mode in ("counts", "counts+conc"):
        cols += vocab.columns(C.TITLE_COUNT_PREFIX)
    if mode == "ratios":
        cols += vocab.columns(C.TITLE_RATIO_PREFIX)
    if mode == "counts+conc":
        cols += list(TT.CONCENTRATION_COLUMNS)
    return cols


def web_feature_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each web mode, the web columns the wide table keeps and how many members are non-zero there.

    One aggregate over one wide table serves all modes, since a title's share is zero where its count is.
    """
    c = _training(spark, data_dir)
    vocab = TT.fit_title_vocabulary(c.web)
    known = web_mode_columns("counts+conc", vocab)
    stats = build_member_features(c, "counts+conc", vocab).agg(F.array(*[F.count_if(F.col(f"`{x}`") != 0) for x in known]).alias("n"))
    place = {x: i for i, x in enumerate(known)} | dict(zip(vocab.columns(C.TITLE_RATIO_PREFIX), map(known.index, vocab.columns())))
    rows = [(mode, i + 1, x, place[x]) for mode in C.WEB_MODES for i, x in enumerate(web_mode_columns(mode, vocab))]
    names = spark.createDataFrame(rows, "mode string, position int, column_name string, place int")
    return stats.crossJoin(names).select("mode", "position", "column_name", F.get("n", F.col("place")).alias("nonzero_members"))


# ---- the same results stated in SQL, for checking the jobs above ----------------------------

CLAIMS_DEDUP_SQL = """
SELECT DISTINCT member_id, icd_code, diagnosis_date FROM claims
"""

CODE_HIERARCHY_SQL = """
SELECT DISTINCT icd_code,
       replace(icd_code, '.', '') AS code_nodot,
       substr(replace(icd_code, '.', ''), 1, 3) AS family3,
       substr(icd_code, 1, 1) AS family1
FROM claims
"""

NIGHT_SESSIONS_SQL = """
SELECT m.member_id,
       count(CASE WHEN hour(a.timestamp) IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 1 END) AS app_night_sessions
FROM churn_labels m LEFT JOIN app_usage a ON a.member_id = m.member_id
GROUP BY m.member_id
"""

APP_SUMMARY_SQL = """
SELECT m.member_id,
       count(a.member_id) AS total_app_sessions,
       count(DISTINCT CAST(a.timestamp AS DATE)) AS app_active_days,
       max(a.timestamp) AS last_app_ts,
       CASE WHEN count(DISTINCT CAST(a.timestamp AS DATE)) = 0 THEN 0.0
            ELSE count(a.member_id) / count(DISTINCT CAST(a.timestamp AS DATE)) END AS sessions_per_active_day,
       CASE WHEN count(a.member_id) > 0 THEN 1 ELSE 0 END AS has_app_usage
FROM churn_labels m LEFT JOIN app_usage a ON a.member_id = m.member_id
GROUP BY m.member_id
"""

CLAIMS_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT member_id, icd_code, diagnosis_date FROM claims)
SELECT m.member_id,
       count(d.member_id) AS total_claims,
       count(DISTINCT d.icd_code) AS unique_icd_count,
       count(DISTINCT d.diagnosis_date) AS active_claim_days,
       min(d.diagnosis_date) AS first_claim_date,
       max(d.diagnosis_date) AS last_claim_date,
       CASE WHEN count(d.member_id) > 0 THEN 1 ELSE 0 END AS has_any_claims
FROM churn_labels m LEFT JOIN d ON d.member_id = m.member_id
GROUP BY m.member_id
"""
