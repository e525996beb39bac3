"""Loading, cleaning, data-quality and split jobs.

Training tables are read with declared schemas; scoring tables arrive as text
exports and are cleaned here (keys and times parsed, unparseable keys dropped).
The quality reports read every table as stored so they describe the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators import splits as S
from ..session import scratch_path
from ..sources.tables import (CLEANERS, SCORING_TABLES, TRAINING_SCHEMAS, read_raw, read_scoring, read_scoring_text,
                              read_training_table, store_tables)

TRAINING_TABLES = tuple(TRAINING_SCHEMAS)
SCORING_TABLE_NAMES = tuple(SCORING_TABLES)
ALL_TABLES = TRAINING_TABLES + SCORING_TABLE_NAMES

# (table, column, kind) of every date and time column of both cohorts.
DATETIME_COLUMNS = (
    ("churn_labels", "signup_date", "date"),
    ("test_members", "signup_date", "date"),
    ("app_usage", "timestamp", "timestamp"),
    ("test_app_usage", "timestamp", "timestamp"),
    ("web_visits", "timestamp", "timestamp"),
    ("test_web_visits", "timestamp", "timestamp"),
    ("claims", "diagnosis_date", "date"),
    ("test_claims", "diagnosis_date", "date"),
)

# Output names of the scoring logs in the key reports.
LOG_NAMES = (("app", "test_app_usage"), ("web", "test_web_visits"), ("claims", "test_claims"))


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, data_dir, n) for n in ALL_TABLES}


def _clean(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return CLEANERS[name](read_scoring_text(spark, data_dir, name))


def clean_scoring_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring members with parsed keys and signup dates; rows whose key does not parse are dropped."""
    return _clean(spark, data_dir, "test_members")


def clean_scoring_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "test_app_usage")


def clean_scoring_web(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "test_web_visits")


def clean_scoring_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "test_claims")


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys, null keys and duplicate keys of the eight tables."""
    return Q.key_integrity(_raw_tables(spark, data_dir), text_keyed=SCORING_TABLE_NAMES)


def datetime_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or unparseable values in every date and time column of both cohorts."""
    return Q.datetime_quality(_raw_tables(spark, data_dir), DATETIME_COLUMNS)


def input_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every column that holds nulls, over the eight stored tables."""
    return Q.input_missingness(_raw_tables(spark, data_dir))


def _scoring_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {label: _clean(spark, data_dir, table) for label, table in LOG_NAMES}


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scoring members found in each cleaned scoring log."""
    return Q.key_coverage(clean_scoring_members(spark, data_dir), _scoring_logs(spark, data_dir))


def key_offset_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every candidate constant key shift; the best one is marked chosen."""
    return Q.key_offset_alignment(clean_scoring_members(spark, data_dir), _scoring_logs(spark, data_dir))


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ids present in both the training and the scoring cohort."""
    return Q.cohort_overlap(read_training_table(spark, data_dir, "churn_labels"),
                            read_raw(spark, data_dir, "test_members"))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/holdout split stratified by churn and outreach."""
    return S.stratified_holdout(read_training_table(spark, data_dir, "churn_labels"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five outcome folds (by churn and outreach) and five propensity folds (by outreach)."""
    return S.stratified_folds(read_training_table(spark, data_dir, "churn_labels"))


def seeded_random_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded standard normal per member and grid configuration."""
    return S.seeded_random_scores(read_training_table(spark, data_dir, "churn_labels"))


def label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member counts and churn/outreach rates overall and in the train and holdout parts."""
    members = read_training_table(spark, data_dir, "churn_labels")
    return Q.label_rates(members, S.stratified_holdout(members))


def load_training_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the four training tables typed, store them as Parquet, and report rows read.

    ``out_dir`` defaults to a new folder under the session's shared checkpoint folder.
    The row counts are read back from the stored tables.
    """
    tables = {n: read_training_table(spark, data_dir, n) for n in TRAINING_TABLES}
    target = out_dir or scratch_path(spark, "training-tables")
    paths = store_tables(tables, target)
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scoring_cohort(spark: SparkSession, data_dir: str):
    """The cleaned scoring cohort (members and three logs)."""
    return read_scoring(spark, data_dir)


# ---- the same results stated in SQL, for checking the jobs above ----------------------------

# Text key to BIGINT as the cleaning jobs parse it: trimmed decimal number -> its integer part.
_PARSED_KEY_SQL = """
CASE WHEN regexp_matches(regexp_replace(CAST(member_id AS VARCHAR), '^\\s+|\\s+$', '', 'g'),
                         '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
     THEN TRY_CAST(CASE WHEN regexp_replace(CAST(member_id AS VARCHAR), '^\\s+|\\s+$', '', 'g') LIKE '-%'
                        THEN '-' ELSE '' END
                   || coalesce(nullif(regexp_extract(regexp_replace(CAST(member_id AS VARCHAR), '^\\s+|\\s+$', '', 'g'),
                                                     '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)
END
"""

COHORT_OVERLAP_SQL = f"""
WITH tr AS (SELECT DISTINCT member_id FROM churn_labels),
     sc AS (SELECT DISTINCT {_PARSED_KEY_SQL} AS member_id FROM test_members)
SELECT (SELECT count(*) FROM tr) AS n_train,
       (SELECT count(*) FROM sc WHERE member_id IS NOT NULL) AS n_scoring,
       (SELECT count(*) FROM tr JOIN sc USING (member_id)) AS overlap
"""

KEY_COVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT {_PARSED_KEY_SQL} AS member_id FROM test_members),
     logs AS (
       SELECT 'app' AS log_name, {_PARSED_KEY_SQL} AS member_id FROM test_app_usage
       UNION ALL SELECT 'web', {_PARSED_KEY_SQL} FROM test_web_visits
       UNION ALL SELECT 'claims', {_PARSED_KEY_SQL} FROM test_claims),
     ids AS (SELECT DISTINCT log_name, member_id FROM logs WHERE member_id IS NOT NULL)
SELECT log_name,
       (SELECT count(*) FROM m WHERE member_id IS NOT NULL) AS members,
       count(*) AS log_ids,
       count(m.member_id) AS overlap
FROM ids LEFT JOIN m USING (member_id)
GROUP BY log_name
"""

STRATIFIED_HOLDOUT_SQL = """
WITH s AS (
  SELECT member_id, 2 * churn + outreach AS stratum,
         CAST(('0x' || substr(md5('h:' || CAST(member_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
  FROM churn_labels),
r AS (
  SELECT member_id, stratum,
         row_number() OVER (PARTITION BY stratum ORDER BY u, member_id) AS pos,
         count(*) OVER (PARTITION BY stratum) AS n_s
  FROM s)
SELECT member_id, CAST(stratum AS INTEGER) AS stratum,
       CASE WHEN pos <= round_even(0.2 * n_s, 0) THEN 'holdout' ELSE 'train' END AS split_name
FROM r
"""
