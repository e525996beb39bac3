"""Silence alerts kept by a stream equal those found in the whole logs."""

from datetime import datetime, timedelta

from carelift.streaming import silence as S
from carelift.streaming.activity import StreamPaths

START = datetime(2025, 1, 1)
SILENT = timedelta(days=11)

# Made-up events as (member, days since the start). Member 9 is no training member, and yet tells the time.
DROPS = [
    [(1, 0), (1, 0), (2, 0), (3, 5.5), (4, None), (9, 12)],
    [(1, 11), (2, 10.99), (3, 16.4), (5, -20), (5, 40)],
    [(2, 30), (2, 45), (1, 11), (9, 60.25)],
    [(5, -9.5), (5, 1), (2, 37), (1, 4), (6, 49.25), (7, 49.26)],  # late events withdraw or move alerts
]


def plain_silences(events, members):
    latest = max(t for _, t in events)
    found = []
    for m in members:
        own = sorted({t for k, t in events if k == m})
        for t, after in zip(own, [*own[1:], None]):
            if t + SILENT <= latest and (after is None or after >= t + SILENT):
                found.append((m, t, t + SILENT, after))
    return sorted(found, key=str)


def test_late_events_restarts_and_merges(spark, tmp_path):
    members = spark.createDataFrame([(i,) for i in range(1, 8)], "member_id long")
    paths = StreamPaths(str(tmp_path / "progress"), str(tmp_path / "out"))
    seen = []
    for i, drop in enumerate(DROPS):
        rows = [(m, None if d is None else START + timedelta(days=d)) for m, d in drop]
        seen += [r for r in rows if r[1]]
        for log, part in (("app", rows[::2]), ("web", rows[1::2])):
            spark.createDataFrame(part, "member_id long, timestamp timestamp_ntz").coalesce(1).write.parquet(str(tmp_path / log / f"part{i}"))
        # Each drop restarts the stream; the periods are merged in every second batch.
        S.start_silence_alerts(spark, str(tmp_path / "app" / "*"), str(tmp_path / "web" / "*"), members, paths, merge_every=2).awaitTermination()
        got = sorted(map(tuple, S.read_alerts(spark, paths.output).collect()), key=str)
        assert got == plain_silences(seen, range(1, 8))
    withdrawn = spark.read.parquet(f"{paths.output}/changes").where("withdrawn").count()
    assert withdrawn > 0


def test_whole_logs(spark, small_dir):
    logs = [spark.read.parquet(f"{small_dir}/{name}.parquet").select("member_id", "timestamp").dropna().collect() for name in ("app_usage", "web_visits")]
    members = [r.member_id for r in spark.read.parquet(f"{small_dir}/churn_labels.parquet").select("member_id").collect()]
    want = plain_silences([tuple(r) for log in logs for r in log], members)
    assert want and sorted(map(tuple, S.silence_alerts(spark, small_dir).collect()), key=str) == want
