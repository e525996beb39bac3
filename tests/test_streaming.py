"""The activity stream equals the batch totals, also when stopped and restarted between files."""

import os
import tempfile

from pyspark.sql import functions as F

from carelift.sources.tables import read_training_table
from carelift.streaming import activity as A


def test_stream_restart_matches_batch(spark, small_dir):
    root = tempfile.mkdtemp(prefix="carelift-stream-test-")
    app = read_training_table(spark, small_dir, "app_usage").select("member_id", "timestamp")
    web = read_training_table(spark, small_dir, "web_visits").select("member_id", "timestamp")
    app_dir, web_dir = os.path.join(root, "app"), os.path.join(root, "web")
    halves_app = app.randomSplit([0.5, 0.5], seed=1)
    halves_web = web.randomSplit([0.5, 0.5], seed=2)
    paths = A.StreamPaths(os.path.join(root, "ckpt"), os.path.join(root, "out"))
    halves_app[0].write.parquet(os.path.join(app_dir, "part1"))
    halves_web[0].write.parquet(os.path.join(web_dir, "part1"))
    # The file source watches folders of files; the halves land as two drops.
    q = A.start_activity_stream(spark, os.path.join(app_dir, "*"), os.path.join(web_dir, "*"), paths)
    q.awaitTermination(600)
    halves_app[1].write.parquet(os.path.join(app_dir, "part2"))
    halves_web[1].write.parquet(os.path.join(web_dir, "part2"))
    q = A.start_activity_stream(spark, os.path.join(app_dir, "*"), os.path.join(web_dir, "*"), paths)
    q.awaitTermination(600)
    got = sorted(map(tuple, A.read_activity_table(spark, paths.output).collect()))
    events = app.select("member_id", F.lit("app").alias("channel"), "timestamp").unionByName(
        web.select("member_id", F.lit("web").alias("channel"), "timestamp"))
    want = sorted(map(tuple, A.activity_totals(events).collect()))
    assert got == want
