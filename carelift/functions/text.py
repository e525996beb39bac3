"""Text column functions: keys, timestamps, URLs, title slugs and keyword hits.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col

# A decimal number such as 123, -7 or 123.0, after surrounding white space is trimmed.
DECIMAL_KEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Timestamp text: date, then optionally a space or T and hh:mm:ss with optional fraction.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# URL parts: an optional scheme, an authority after '//' (the first group), then the path (the second).
URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://([^/?#]*))?([^?#]*)"


def strip_space(c: Column | str) -> Column:
    """Trim surrounding white space of any kind (Spark's ``trim`` only removes blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parse_member_key(c: Column | str) -> Column:
    """Text key to BIGINT: the integer part of a trimmed decimal number, else null."""
    t = strip_space(col(c).cast("string"))
    int_part = F.regexp_extract(t, r"^([+-]?)([0-9]*)", 2)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.when(int_part == "", F.lit("0")).otherwise(int_part)
    value = F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")), digits).try_cast("bigint")
    return F.when(t.rlike(DECIMAL_KEY_PATTERN), value)


def parse_timestamp_text(c: Column | str) -> Column:
    """Timestamp text to TIMESTAMP_NTZ; a bare date is midnight; anything else is null."""
    t = col(c).cast("string")
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_date_text(c: Column | str) -> Column:
    """yyyy-mm-dd text to DATE; anything else, empty text included, is null."""
    t = col(c).cast("string")
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("date"))


def url_parts(url: Column | str) -> tuple[Column, Column, Column]:
    """(domain, path depth, length) of a URL; a null URL gives ('', 0, 0).

    The domain is the lower-cased authority with user info and port; a URL without
    '//' after its optional scheme is all path. The last path segment drops
    everything from its first ';'. An authority with unbalanced brackets yields
    ('', 0, length).
    """
    u = F.coalesce(col(url).cast("string"), F.lit(""))

    def parts(authority: Column, core: Column) -> Column:
        unbalanced = F.contains(authority, F.lit("[")) != F.contains(authority, F.lit("]"))
        depth = F.length(core) - F.length(F.replace(core, F.lit("/"), F.lit(""))) + 1
        return F.struct(F.when(unbalanced, F.lit("")).otherwise(F.lower(authority)).alias("domain"),
                        F.when(unbalanced | (core == ""), F.lit(0)).otherwise(depth).cast("int").alias("depth"))

    path = F.regexp_replace(F.regexp_extract(u, URL_PATTERN, 2), r";[^/]*$", "")
    found = F.array(F.struct(F.regexp_extract(u, URL_PATTERN, 1).alias("authority"), F.regexp_replace(path, r"^/+|/+$", "").alias("core")))
    # In a lambda, the patterns run once for each URL, however often their results are used.
    both = F.transform(found, lambda x: parts(x["authority"], x["core"]))[0]
    return both["domain"], both["depth"], F.length(u).cast("int")


def title_key(title: Column | str) -> Column:
    """A title as compared by the vocabulary: exact text, null taken as ''."""
    return F.coalesce(col(title).cast("string"), F.lit(""))


def title_slug(title: Column | str) -> Column:
    """Trim, turn white-space runs into '_', then keep only [A-Za-z0-9_]."""
    t = strip_space(col(title))
    return F.regexp_replace(F.regexp_replace(t, r"\s+", "_"), r"[^A-Za-z0-9_]", "")


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text holds any keyword as a literal substring; null text is false."""
    low = F.lower(col(text))
    words = [k.lower() for k in keywords]
    if not words:
        return F.lit(False)
    hit = None
    for w in words:
        term = F.contains(low, F.lit(w))
        hit = term if hit is None else (hit | term)
    return F.coalesce(hit, F.lit(False))
