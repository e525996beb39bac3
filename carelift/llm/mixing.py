"""Mixing sources to target weights by word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelift.session import cut_lineage

#: The random keys of each source are cut into two to this power ranges for the prefix sums.
RANGE_BITS = 10

SPACE = r"[\x20\x09-\x0D]"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.coalesce(bare, F.lit("")) == "", 0).otherwise(F.size(F.split(bare, SPACE + "+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target``: how the words of all sources are shared out anew.

    ``sizes`` has one row per source. The weights repeat over the sources in code-point
    order, null last. No target exceeds ``max_epochs`` times its source; what that leaves
    over goes to the others by weight. Sorted by limit per weight, the sources that reach
    their limit come first, so running sums give the share per weight of the rest.
    """
    # One row per source: a short list whatever the number of documents.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.select("source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), place).alias("weight"))
    rows = rows.withColumn("most", max_epochs * F.col("source_size"))
    tightest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, every = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(tightest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def _keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """Each document with its random key, a hash of id and text, and the range that the key is in."""
    rows = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("key"), count_words(F.col("text")).alias("size"), *more)
    return rows.withColumn("span", F.shiftright("key", 64 - RANGE_BITS))


def _take(rows: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to keyed rows."""
    spans = rows.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
    targets = source_targets(spans.groupBy("source").agg(F.sum("span_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("offset", F.coalesce(F.sum("span_size").over(earlier), F.lit(0)))
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    spans = spans.alias("a").join(targets.alias("b"), same).select("a.source", "span", "offset", "source_size", "target")

    inside = Window.partitionBy("source", "span").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    budget = F.floor("target")
    epochs = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("offset") - F.col("start")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.alias("a").join(spans.alias("b"), same & (F.col("a.span") == F.col("b.span"))).select("a.*", "source_size", "target", taken.cast("long").alias("taken"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3.0) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken`` with one row per document.

    Each source is passed over in a random but repeatable order, as often as its target
    holds it whole; a last pass ends at the exact word where the target is met, so ``taken``
    sums to the target rounded down. Null texts and texts without words have size 0 and add
    nothing. Repeated rows count each on their own; an empty table gives an empty mix; other
    columns are left out.
    """
    taken = _take(cut_lineage(_keyed(docs)), weights, max_epochs)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3.0) -> DataFrame:
    """The mixed corpus: each document once for every pass that takes it, with all its columns.

    The document at which a source's budget ends is cut after the last word that fits.
    Documents from which nothing is taken, such as empty ones, are not part of the mix.
    """
    taken = _take(_keyed(docs, F.struct("*").alias("doc")), weights, max_epochs).where("taken > 0")
    passes = taken.select("doc", "size", "taken", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))).alias("earlier"))
    words = F.least("size", F.col("taken") - F.col("earlier") * F.col("size"))
    text = F.col("doc.text")
    cut = F.array_join(F.slice(F.split(text, rf"(?<!{SPACE})(?={SPACE})"), F.lit(1), words.cast("int")), "")
    text = F.when(words < F.col("size"), cut).otherwise(text)
    return passes.select(*[(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns])
