"""Data-quality reports over the member tables and logs of both cohorts.

Each report is one pass per table (a single aggregate with conditional counts),
and the per-table rows are unioned. Scoring tables are measured on their raw
text with the same parse rules the cleaning jobs use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from ..functions.columns import count_where
from ..functions.text import parse_date_text, parse_member_key, parse_timestamp_text

KEY = "member_id"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_integrity(tables: Mapping[str, DataFrame], text_keyed: Sequence[str] = ()) -> DataFrame:
    """rows, distinct non-null keys, null keys and duplicates (rows - distinct keys) per table.

    Keys of tables named in ``text_keyed`` are parsed from text first, so junk is null.
    Distinct keys come from an exact count-distinct (a shuffle on the key).
    """
    frames = []
    for name, df in tables.items():
        k = parse_member_key(KEY) if name in text_keyed else F.col(KEY)
        stats = df.select(k.alias("__k")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("__k").alias("distinct_keys"),
            count_where(F.col("__k").isNull()).alias("null_keys"))
        frames.append(stats.select(F.lit(name).alias("table_name"), "rows", "distinct_keys", "null_keys",
                                   (F.col("rows") - F.col("distinct_keys")).alias("duplicates")))
    return _union(frames)


def _bad_value(df: DataFrame, column: str, kind: str):
    dtype = df.schema[column].dataType
    c = F.col(f"`{column}`")
    if isinstance(dtype, StringType):
        parsed = parse_date_text(c) if kind == "date" else parse_timestamp_text(c)
        return parsed.isNull()
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return c.isNull()
    parsed = parse_date_text(c.cast("string")) if kind == "date" else parse_timestamp_text(c.cast("string"))
    return parsed.isNull()


def datetime_quality(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Null or unparseable values per (table, column, kind) with kind 'date' or 'timestamp'.

    A column absent from its table reports present = false with zero counts.
    """
    frames = []
    spark = next(iter(tables.values())).sparkSession
    for table, column, kind in columns:
        df = tables[table]
        if column not in df.columns:
            frames.append(spark.createDataFrame(
                [(table, column, False, 0, 0, 0.0)],
                "table_name string, column_name string, present boolean, rows bigint, bad bigint, pct_bad double"))
            continue
        stats = df.agg(F.count(F.lit(1)).alias("rows"), count_where(_bad_value(df, column, kind)).alias("bad"))
        pct = F.when(F.col("rows") > 0, F.lit(100.0) * F.col("bad") / F.col("rows")).otherwise(F.lit(0.0))
        frames.append(stats.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                   F.lit(True).alias("present"), "rows", "bad", pct.alias("pct_bad")))
    return _union(frames)


def input_missingness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null share of every column of every table, keeping only columns that hold nulls."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                       *[count_where(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                         for i, c in enumerate(cols)])
        long = stats.select(F.col("__rows").alias("rows"), F.inline(rows))
        frames.append(long.where(F.col("nulls") > 0).select(
            F.lit(name).alias("table_name"), "column_name", "nulls", "rows",
            (F.col("nulls") / F.col("rows").cast("double")).alias("null_share")))
    return _union(frames)


def distinct_keys(df: DataFrame, parse: bool = True) -> DataFrame:
    """The distinct non-null member ids of a table (parsed from text when ``parse``)."""
    k = parse_member_key(KEY) if parse else F.col(KEY)
    return df.select(k.alias(KEY)).where(F.col(KEY).isNotNull()).distinct()


def key_coverage(members: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct members, distinct log ids and their overlap, per cleaned scoring log."""
    ids = distinct_keys(members, parse=False)
    n_members = ids.agg(F.count(F.lit(1)).alias("members"))
    frames = []
    for name, log in logs.items():
        lids = distinct_keys(log, parse=False)
        flagged = lids.join(ids.select(KEY, F.lit(1).alias("__m")), KEY, "left")
        stats = flagged.agg(F.count(F.lit(1)).alias("log_ids"), F.count("__m").alias("overlap"))
        frames.append(stats.crossJoin(n_members).select(F.lit(name).alias("log_name"), "members", "log_ids", "overlap"))
    return _union(frames)


def key_offset_alignment(members: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Overlap of every candidate constant key shift between cleaned logs and members.

    Candidates: 0, and per non-empty log mmin - 1, mmin - min(log) and mmin - max(log),
    where mmin is the least member id. The shift table is tiny (at most 10 rows)
    and broadcast; each log's distinct ids are shifted by every candidate and
    equi-joined to the member ids. Fails when no shift overlaps at all.
    """
    ids = distinct_keys(members, parse=False)
    mmin = ids.agg(F.min(KEY)).first()[0]
    if mmin is None:
        raise ValueError("the scoring member table has no parseable key")
    log_ids = {name: distinct_keys(log, parse=False) for name, log in logs.items()}
    candidates = [0]
    for lids in log_ids.values():
        lo, hi = lids.agg(F.min(KEY), F.max(KEY)).first()
        if lo is not None:
            candidates += [mmin - 1, mmin - lo, mmin - hi]
    shifts = sorted(set(candidates))
    spark = members.sparkSession
    shift_df = F.broadcast(spark.createDataFrame([(s,) for s in shifts], "shift bigint"))
    overlaps = []
    for name, lids in log_ids.items():
        shifted = lids.crossJoin(shift_df).select("shift", (F.col(KEY) + F.col("shift")).alias(KEY))
        hits = shifted.join(ids, KEY).groupBy("shift").agg(F.count(F.lit(1)).alias(f"overlap_{name}"))
        overlaps.append(hits)
    out = shift_df
    for o in overlaps:
        out = out.join(o, "shift", "left")
    names = list(log_ids)
    filled = [F.coalesce(F.col(f"overlap_{n}"), F.lit(0)).cast("long").alias(f"overlap_{n}") for n in names]
    table = out.select("shift", *filled)
    total = sum((F.col(f"overlap_{n}") for n in names), F.lit(0).cast("long"))
    table = table.select("*", total.alias("overlap_total"))
    best = table.orderBy(F.desc("overlap_total"), F.asc("shift")).first()
    if best is None or best["overlap_total"] == 0:
        raise ValueError("no key shift aligns the scoring logs with the scoring members")
    return table.select("*", (F.col("shift") == F.lit(best["shift"])).alias("chosen"))


def cohort_overlap(train_members: DataFrame, scoring_members: DataFrame) -> DataFrame:
    """Distinct training ids, distinct parsed scoring ids and ids in both."""
    tr = distinct_keys(train_members, parse=False)
    sc = distinct_keys(scoring_members, parse=True)
    both = tr.select(KEY, F.lit(1).alias("__t")).join(sc.select(KEY, F.lit(1).alias("__s")), KEY, "full")
    return both.agg(F.count("__t").alias("n_train"), F.count("__s").alias("n_scoring"),
                    count_where(F.col("__t").isNotNull() & F.col("__s").isNotNull()).alias("overlap"))


def label_rates(members: DataFrame, split: DataFrame, key: str = KEY) -> DataFrame:
    """Members, churn rate and outreach rate overall and per split part."""
    joined = members.select(key, "churn", "outreach").join(split.select(key, "split_name"), key, "left")
    parts = joined.select(F.explode(F.array(F.lit("all"), F.col("split_name"))).alias("split_name"),
                          "churn", "outreach").where(F.col("split_name").isNotNull())
    return parts.groupBy("split_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("churn").cast("double")).alias("churn_rate"),
        F.avg(F.col("outreach").cast("double")).alias("outreach_rate"))
