"""Distributed ranking and running totals.

``Window.orderBy`` without partition keys moves every row into one task. These
helpers instead deal the rows into ranges of the sort order, store them with the
number of their range, prefix-sum the small (group x range) table into offsets, and
finish with a window per range. Ties in the sort key are split by the remaining sort
columns, so a heavily tied score does not pile into one range as long as the order
ends in a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, spread

Order = Sequence[tuple[str, bool]]  # (column, ascending)


def _sort_cols(order: Order) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def running_totals(df: DataFrame, order: Order, sums: dict[str, Column], partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``order`` within each partition group.

    The order should be total (end in a unique key) for row-level results; with
    ties, tied rows get an arbitrary but consistent split. Also adds
    ``group_rows``, the row count of the row's partition group.
    """
    groups, names = list(partition_cols), list(sums)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select("*", *[v.alias(f"__v_{k}") for k, v in sums.items()]).repartitionByRange(ranges, *groups, *_sort_cols(order))
    # Stored with its range, a row stays in it even if a task has to run again.
    staged = cut_lineage(dealt.withColumn("__range", F.spark_partition_id()))
    per_range = staged.groupBy(*groups, "__range").agg(
        F.count(F.lit(1)).alias("__rows"), *[F.sum(f"__v_{k}").alias(f"__s_{k}") for k in names])
    # One row per group and range that it spans. Without groups, that is one row per range.
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *[F.col(g).alias(f"__g_{g}") for g in groups], F.col("__range").alias("__r"), F.sum("__rows").over(Window.partitionBy(*groups)).alias("group_rows"),
        *[F.coalesce(F.sum(f"__s_{k}").over(earlier), F.lit(0)).alias(f"__o_{k}") for k in names])
    same = F.col("__range") == F.col("__r")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"__g_{g}"))
    # Spark takes stored rows for smaller than they are. A left join never sends them whole to all tasks, only the offsets.
    joined = staged.join(offsets if groups else F.broadcast(offsets), same, "left")
    inside = Window.partitionBy(*groups, "__range").orderBy(*_sort_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(*df.columns, "group_rows", *[(F.col(f"__o_{k}") + F.sum(f"__v_{k}").over(inside)).alias(k) for k in names])


def global_rank(df: DataFrame, order: Order, partition_cols: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Dense 1..n position of every row in ``order`` within its partition group, plus ``group_rows``.

    ``order`` must be total (end in a unique key) for the positions to be unique.
    """
    return running_totals(df, order, {rank_col: F.lit(1).cast("long")}, partition_cols)


def average_rank(df: DataFrame, value_col: str, rank_col: str = "avg_rank", partition_cols: Sequence[str] = ()) -> DataFrame:
    """Descending rank with ties sharing their average rank; null values stay unranked.

    avg_rank = (rows with a greater value) + (rows with an equal value + 1) / 2.
    """
    partition_cols = list(partition_cols)
    valued = df.where(F.col(value_col).isNotNull())
    per_value = valued.groupBy(*partition_cols, value_col).agg(F.count(F.lit(1)).alias("__ties"))
    ranked = running_totals(per_value, [(value_col, False)], {"__through": F.col("__ties")}, partition_cols)
    ranks = ranked.select(*partition_cols, value_col,
                          (F.col("__through") - F.col("__ties") + (F.col("__ties") + 1) / 2.0).alias(rank_col))
    # As a table of its own, this side leaves Spark free to split a value that very many rows share over tasks.
    joined = df.join(spread(cut_lineage(ranks)), [*partition_cols, value_col], "left")
    return joined.select(*df.columns, rank_col)
