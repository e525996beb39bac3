"""Character Markov models of two kinds of strings, compared by log-likelihood ratio.

Everything here is DataFrame expressions. A character's probability follows its two
predecessors, backed off to one predecessor and then to a uniform guess: the less often a
long context was seen, the more the shorter one counts. The model is a single array with one
log ratio for each of ``len(alphabet) + 1`` cubed character triples, so its size is fixed by
the alphabet and not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelift.session import cut_lineage

#: How many sightings of a context weigh as much as the shorter context.
BACKOFF = 4.0


def _codes(text: Column, alphabet: str) -> Column:
    """Each character's place in the alphabet from 1; 0 for all others and for the string's edges."""
    return F.transform(F.split(text, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(alphabet), c)))


def _triples(text: Column, alphabet: str) -> Column:
    """The number of each character triple in ``text``, with two edge characters before it."""
    base = len(alphabet) + 1
    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("ids"))
    return F.aggregate(
        _codes(text, alphabet), start,
        lambda s, c: F.struct((s["last"] * base % base**2 + c).alias("last"), F.array_append(s["ids"], s["last"] * base + c).alias("ids")),
        lambda s: s["ids"],
    )


def fit_log_ratio(samples: DataFrame, alphabet: str) -> DataFrame:
    """One row with ``ratio``: log P(character | context) of the wanted strings less that of the others.

    ``samples`` has ``text`` and the boolean ``wanted``. Without any samples all ratios are zero.
    """
    base = len(alphabet) + 1
    seen = (
        samples.where("text is not null and wanted is not null")
        .select("wanted", F.explode(_triples(F.col("text"), alphabet)).alias("triple"))
        .groupBy("triple")
        .agg(F.count_if("wanted").alias("n1"), F.count_if(~F.col("wanted")).alias("n0"))
    )
    grid = samples.sparkSession.range(base**3).withColumnRenamed("id", "triple").join(seen, "triple", "left").fillna(0)
    context, pair, last = F.expr(f"triple div {base}"), F.col("triple") % base**2, F.expr(f"triple div {base} % {base}")

    def logp(n: str) -> Column:
        total = lambda by: F.sum(n).over(Window.partitionBy(by))
        short = (total(pair) + BACKOFF / base) / (total(last) + BACKOFF)
        return F.log((F.col(n) + BACKOFF * short) / (total(context) + BACKOFF))

    rows = grid.select("triple", (logp("n1") - logp("n0")).alias("ratio"))
    model = rows.agg(F.transform(F.array_sort(F.collect_list(F.struct("triple", "ratio"))), lambda x: x["ratio"]).alias("ratio"))
    return cut_lineage(model)


def log_ratio(text: Column, ratio: Column, alphabet: str) -> Column:
    """Sum of the log ratios over the characters of ``text``; ``ratio`` is the fitted array."""
    base = len(alphabet) + 1
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(
        _codes(text, alphabet), start,
        lambda s, c: F.struct((s["last"] * base % base**2 + c).alias("last"), (s["sum"] + F.get(ratio, s["last"] * base + c)).alias("sum")),
        lambda s: s["sum"],
    )
