"""URL filtering: host and path rules first, character language models for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelift.llm.markov import fit_log_ratio, log_ratio

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Letters, one sign for all digits, and what separates the parts of a URL.
ALPHABET = LOWER + "0/.-_"

#: Words that mark a URL as a rejected example: gambling, pills, adult pages, spam and advert delivery.
REJECTED_WORDS = (
    "ads", "adserver", "bet", "bets", "betting", "casino", "escort", "jackpot", "loans", "pills", "poker",
    "porn", "sex", "slots", "spam", "torrent", "track", "tracker", "viagra", "warez", "xxx",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, such as ``example.net/en/``, or null.

    A rule fits its host and all hosts below it if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        top, slash, rest = rule.partition("/")
        fits = ((host == top) | host.endswith("." + top)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _spelling(host: Column, path: Column) -> Column:
    """What the models read: host and path in lower case with every digit as 0."""
    return F.regexp_replace(F.translate(F.concat(host, path), UPPER, LOWER), "[0-9]", "0")


def judge_urls(urls: DataFrame, rules: dict[str, str], rejected_words: tuple[str, ...] = REJECTED_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` to ``page_id`` and ``url``.

    URLs that hold a rejected word train the model of rejected URLs, all others that of
    accepted ones. A URL's score is its log-likelihood difference per character. The limit
    below which a URL is blocked is calibrated on both groups. A rule's verdict outranks
    the score. Null URLs and those without ``://`` have an empty host and path and
    are judged as an empty string; with no rejected examples at all nothing is blocked by
    score. Repeated rows are judged alike; other columns are left out.
    """
    parts = urls.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    spelled = parts.withColumn("text", _spelling(F.col("host"), F.col("path")))
    bad = rf"(^|[^a-z])({'|'.join(rejected_words)})([^a-z]|$)"
    samples = spelled.select("text", (~F.col("text").rlike(bad)).alias("wanted"))
    model = fit_log_ratio(samples, ALPHABET)

    def scored(rows: DataFrame) -> DataFrame:
        total = log_ratio(F.col("text"), F.col("ratio"), ALPHABET)
        return rows.withColumn("ratio", model.scalar()).withColumn("score", total / F.greatest(F.length("text"), F.lit(1))).drop("ratio")

    limit = _best_limit(scored(samples))
    judged = scored(spelled).withColumn("rule", match_rule(F.col("host"), F.col("path"), rules)).withColumn("limit", limit.scalar())
    by_rule = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule])[F.col("rule")] if rules else F.lit(None)
    verdict = F.coalesce(by_rule, F.when(F.col("score") < F.col("limit"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def _best_limit(scores: DataFrame) -> DataFrame:
    """One row: the score below which a URL is blocked; null without rejected examples.

    It lies halfway between the median of the rejected examples and the score that 99 in 100
    accepted ones exceed, and never above the latter. A few wrongly labelled URLs don't move it.
    """
    rejected = F.percentile_approx(F.when(~F.col("wanted"), F.col("score")), 0.5, 10000)
    accepted = F.percentile_approx(F.when(F.col("wanted"), F.col("score")), 0.01, 10000)
    return scores.agg(F.when(rejected.isNotNull(), F.least(accepted, (accepted + rejected) / 2)).alias("limit"))
