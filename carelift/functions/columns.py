"""Scalar column helpers shared by the feature and evaluation operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'")


def date_literal(value: dt.date | dt.datetime) -> Column:
    return F.expr(f"DATE'{value:%Y-%m-%d}'")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, 0.0 when either side is null or the denominator is 0."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def floor_days_between(ts: Column | str, end: dt.datetime) -> Column:
    """Whole days from ``ts`` to ``end``, floored (an event 10 hours after ``end`` gives -1)."""
    diff = F.timestamp_diff("MICROSECOND", col(ts), ts_literal(end))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def days_between_dates(d: Column | str, end: dt.date | dt.datetime) -> Column:
    return F.datediff(date_literal(end), col(d)).cast("int")


def with_sentinel(value: Column, sentinel: int) -> Column:
    return F.coalesce(value, F.lit(sentinel)).cast("int")


def flag(predicate: Column) -> Column:
    """A 0/1 integer flag; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def count_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true, as BIGINT (null predicates never count)."""
    return F.count(F.when(predicate, F.lit(1)))


def cut_size(x: Column, n: Column) -> Column:
    """max(1, round-half-even(x * n)) as BIGINT: how many ranked members a fraction x takes."""
    return F.greatest(F.lit(1), F.rint(x * n.cast("double")).cast("long"))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; a null stays null."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))
