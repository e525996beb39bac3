"""Parsing of dirty keys, times and URLs."""

import datetime as dt

from pyspark.sql import functions as F

from carelift.functions.text import parse_date_text, parse_member_key, parse_timestamp_text, url_parts


def test_member_keys(spark):
    # Made-up export dirt: padded, decimal, junk and empty keys.
    keys = ["3000000123", " 3000000123 ", "3000000123.0", "N/A", "#REF!", "", None, "12.7", "-4.5", ".5", "1e5"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(parse_member_key("k")).collect()]
    assert got == [3000000123, 3000000123, 3000000123, None, None, None, None, 12, -4, 0, None]


def test_times_and_dates(spark):
    vals = ["2025-07-03 22:15:00", "2025-07-03T22:15:00", "2025-07-03", "not recorded", "", None,
            "2025-07-03 22:15:00.5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    ts = [r[0] for r in df.select(parse_timestamp_text("v")).collect()]
    assert ts[0] == ts[1] == dt.datetime(2025, 7, 3, 22, 15)
    assert ts[2] == dt.datetime(2025, 7, 3)
    assert ts[3:6] == [None, None, None]
    assert ts[6] == dt.datetime(2025, 7, 3, 22, 15, 0, 500000)
    ds = [r[0] for r in df.select(parse_date_text("v")).collect()]
    assert ds[2] == dt.date(2025, 7, 3) and ds[0] is None and ds[3] is None


def test_url_parts(spark):
    # Made-up page addresses with the usual dirt.
    urls = ["https://Portal.Example.org/health/diet/plan?utm=1#top", "portal.example.org/a/b",
            "http://user:pw@Host.example:8080/x/;p=1", None, "https://[broken/path", "https://h.example/"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    d, depth, length = url_parts(F.col("u"))
    got = [tuple(r) for r in df.select(d, depth, length).collect()]
    assert got[0] == ("portal.example.org", 3, len(urls[0]))
    assert got[1] == ("", 3, len(urls[1]))
    assert got[2] == ("user:pw@host.example:8080", 1, len(urls[2]))
    assert got[3] == ("", 0, 0)
    assert got[4][0] == "" and got[4][1] == 0
    assert got[5] == ("h.example", 0, len(urls[5]))


def test_url_patterns_run_once(spark):
    """A log has far more addresses than any other text, so no pattern may run again for each use of what it found."""
    _, depth, _ = url_parts("u")
    plan = spark.createDataFrame([("a/b",)], "u string").select(depth.alias("depth"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_") <= 4
