"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelift.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of the links (a, b).

    Each round points the larger neighbours of every node, and then the smaller ones, to the
    smallest node around, until every link ends at a root. The rounds grow with the logarithm
    of the longest path. Each aggregates before it joins, so a node with very many links is
    summed up where the links are and its rows can be split over tasks.
    """
    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("all")).first()
        if now == state or not now["n"]:
            return pairs.select("a", "b").union(pairs.select("b", "b")).distinct().toDF("node", "root")
        state = now
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        small = small.select("b", "root").union(small.select("a", "root"))
        pairs = cut_lineage(small.toDF("a", "b").where("a <> b").distinct())
