"""Secret scanning: fixed patterns, and character models that tell random strings from ordinary identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelift.llm.markov import fit_log_ratio, log_ratio

#: Kinds of span in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Java patterns of the fixed kinds; a match counts if the given group has the given length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Long unbroken strings that the character models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Small letters stand for themselves, A for any capital, 0 for any digit.
ALPHABET = "abcdefghijklmnopqrstuvwxyzA0"

#: Natural-log odds that a string must reach to be called random; a text has far more words than secrets.
MIN_LOG_ODDS = 15.0


def _shape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, "[A-Z]", "A"), "[0-9]", "0")


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as structs (start, kind_no, end, value), in code points, end exclusive."""
    span = "struct<start:int,kind_no:int,end:int,value:string>"
    none = F.array().cast(f"array<{span}>")
    whole, part = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), part.alias("part"))
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def step(s: Column, x: Column) -> Column:
        begin = s["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["whole"]), F.lit(0))
        found = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"), x["part"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= least, F.array_append(s["out"], found)).otherwise(s["out"]).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["out"])).otherwise(none)


def _samples(texts: DataFrame) -> DataFrame:
    """Labelled strings: ordinary identifiers from long plain words of the corpus, and random ones in hex and base 64.

    Identifiers are the word itself and its parts put together as programs and addresses do it.
    The random strings are digests of the words, so reruns train the same model.
    """
    words = texts.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][a-z]{11,}\b"), F.lit(0)))).alias("word"))
    parts = [F.lower(F.substring("word", 1, 4)), F.substring("word", 5, 4), F.expr("substring(word, 9)")]
    snake = F.concat_ws("_", *parts)
    ordinary = [F.col("word"), snake, F.upper(snake), F.concat_ws("-", *parts), F.concat_ws("/", *parts), F.concat(parts[0], *map(F.initcap, parts[1:]))]
    digest = F.sha2("word", 256)
    random = [F.substring(digest, 1, 24), F.substring(F.base64(F.unhex(digest)), 1, 24)]
    both = F.array(*[F.struct(text.alias("text"), F.lit(wanted).alias("wanted")) for wanted, group in ((False, ordinary), (True, random)) for text in group])
    return words.select(F.inline(both)).select(_shape(F.col("text")).alias("text"), "wanted")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``found``: an array of (start, kind_no, end, value) in text order.

    The fixed patterns give the kinds assign, access and hex. Any other string of 20 or more
    characters whose log-likelihood as a random string beats that as an identifier by
    ``MIN_LOG_ODDS`` is a span of kind random, unless it overlaps one of the fixed kinds.
    Null and empty texts have no spans; each row is scanned by itself, repeated rows alike;
    other columns are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = fit_log_ratio(_samples(texts), ALPHABET)
    text = F.col("text")
    fixed = texts.select(
        "doc_id",
        F.concat(*[_spans(text, kind, *rule) for kind, rule in PATTERNS.items()]).alias("fixed"),
        _spans(text, "random", CANDIDATE, 0, 20).alias("strings"),
    ).withColumn("ratio", model.scalar())

    def is_random(x: Column) -> Column:
        apart = ~F.exists("fixed", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
        return apart & (log_ratio(_shape(x["value"]), F.col("ratio"), ALPHABET) >= MIN_LOG_ODDS)

    return fixed.select("doc_id", F.array_sort(F.concat("fixed", F.filter("strings", is_random))).alias("found"))


def span_list(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(kinds, x["kind_no"]), x["start"], x["end"])), ",")
