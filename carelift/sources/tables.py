"""Reading the training and scoring tables.

Columns are chosen by name and cast to declared types; unknown extra member
columns (such as ``plan_type``) pass through and become features. Tables may be
Parquet or CSV with a header. Nothing is dropped or deduplicated at read time.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_date_text, parse_member_key, parse_timestamp_text

# Declared columns of each training table; (name, type, required).
TRAINING_SCHEMAS: dict[str, tuple[tuple[str, str, bool], ...]] = {
    "churn_labels": (("member_id", "bigint", True), ("signup_date", "date", True),
                     ("churn", "int", True), ("outreach", "int", True)),
    "app_usage": (("member_id", "bigint", True), ("timestamp", "timestamp_ntz", True)),
    "web_visits": (("member_id", "bigint", True), ("timestamp", "timestamp_ntz", True),
                   ("title", "string", True), ("url", "string", False)),
    "claims": (("member_id", "bigint", True), ("icd_code", "string", True),
               ("diagnosis_date", "date", True)),
}

# The scoring cohort's tables and the training table each one mirrors.
SCORING_TABLES = {
    "test_members": "churn_labels",
    "test_app_usage": "app_usage",
    "test_web_visits": "web_visits",
    "test_claims": "claims",
}

# Tables whose extra columns pass through to the output.
PASS_THROUGH = {"churn_labels", "test_members"}


@dataclass(frozen=True)
class Cohort:
    """The member table of a cohort and its three activity logs, typed."""

    members: DataFrame
    app: DataFrame
    web: DataFrame
    claims: DataFrame


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table as it is; a missing table is an error."""
    path = table_path(data_dir, name, fmt)
    try:
        if fmt == "csv":
            return spark.read.option("header", True).option("escape", '"').csv(path)
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"table {name} not found at {path}") from exc


def _require_key(df: DataFrame, name: str, key: str = "member_id") -> None:
    if key not in df.columns:
        raise ValueError(f"table {name} has no {key} column")


def _typed(df: DataFrame, name: str, schema: tuple[tuple[str, str, bool], ...], as_text: bool) -> DataFrame:
    cols = []
    declared = {c for c, _, _ in schema}
    for cname, ctype, required in schema:
        target = "string" if as_text else ctype
        if cname in df.columns:
            src = F.col(f"`{cname}`")
            cols.append(src.cast("string").alias(cname) if as_text else src.try_cast(ctype).alias(cname))
        elif required and cname == "member_id":
            raise ValueError(f"table {name} has no {cname} column")
        else:
            cols.append(F.lit(None).cast(target).alias(cname))
    if name in PASS_THROUGH:
        cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)


def read_training_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One training table with its declared schema, columns chosen by name."""
    df = read_raw(spark, data_dir, name, fmt)
    _require_key(df, name)
    return _typed(df, name, TRAINING_SCHEMAS[name], as_text=False)


def read_training(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Cohort:
    return Cohort(*(read_training_table(spark, data_dir, n, fmt) for n in TRAINING_SCHEMAS))


def read_scoring_text(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw scoring table with every declared column read as text."""
    df = read_raw(spark, data_dir, name, fmt)
    _require_key(df, name)
    schema = TRAINING_SCHEMAS[SCORING_TABLES[name]]
    if name == "test_members":
        schema = (("member_id", "bigint", True), ("signup_date", "date", True))
    return _typed(df, name, schema, as_text=True)


def clean_members(raw: DataFrame) -> DataFrame:
    """Parse keys and signup dates of raw scoring members; drop rows whose key does not parse."""
    extra = [c for c in raw.columns if c not in ("member_id", "signup_date")]
    out = raw.select(parse_member_key("member_id").alias("member_id"),
                     parse_date_text("signup_date").alias("signup_date"), *extra)
    return out.where(F.col("member_id").isNotNull())


def clean_app(raw: DataFrame) -> DataFrame:
    out = raw.select(parse_member_key("member_id").alias("member_id"),
                     parse_timestamp_text("timestamp").alias("timestamp"))
    return out.where(F.col("member_id").isNotNull())


def clean_web(raw: DataFrame) -> DataFrame:
    out = raw.select(parse_member_key("member_id").alias("member_id"),
                     parse_timestamp_text("timestamp").alias("timestamp"),
                     F.col("title").cast("string").alias("title"), F.col("url").cast("string").alias("url"))
    return out.where(F.col("member_id").isNotNull())


def clean_claims(raw: DataFrame) -> DataFrame:
    out = raw.select(parse_member_key("member_id").alias("member_id"),
                     F.col("icd_code").cast("string").alias("icd_code"),
                     parse_date_text("diagnosis_date").alias("diagnosis_date"))
    return out.where(F.col("member_id").isNotNull())


CLEANERS = {
    "test_members": clean_members,
    "test_app_usage": clean_app,
    "test_web_visits": clean_web,
    "test_claims": clean_claims,
}


def read_scoring(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Cohort:
    """The scoring cohort, cleaned: parsed keys and times, unparseable keys dropped."""
    return Cohort(*(CLEANERS[n](read_scoring_text(spark, data_dir, n, fmt)) for n in SCORING_TABLES))


def store_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write typed tables as Parquet under ``out_dir`` and return their paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
