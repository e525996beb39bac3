"""Alerts for members who fell silent, kept up to date while the activity logs arrive as streams.

Time is cut into periods as long as the silence that raises an alert. Two events of one period
are always closer than that, so a period's first and last event say all about its silences.
They are minima and maxima: every micro-batch adds its own, Spark combines them before any shuffle,
and neither repeated nor late rows, nor a batch that runs again, can spoil them. A late event may
withdraw an alert.

The output folder has two tables, partitioned by batch, to which batches only ever add:
``periods`` with those events and ``changes`` with alerts raised, ended or withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_training_table, table_path
from .activity import KEY, StreamPaths, log_stream, new_stream_paths

#: Days without any event after which a member counts as silent.
SILENT_DAYS = 11

#: Every so many batches the periods are merged into one batch's folder, where later batches start to read.
MERGE_EVERY = 20

PERIODS = f"{KEY} long, period long, first timestamp_ntz, last timestamp_ntz, batch_id long"
CHANGES = f"{KEY} long, silent_from timestamp_ntz, alert_at timestamp_ntz, returned_at timestamp_ntz, withdrawn boolean, batch_id long"


def active_periods(events: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """First and last event of each member in every period of ``days`` calendar days; null timestamps don't count."""
    period = F.floor(F.unix_date(F.to_date("timestamp")) / days).alias("period")
    return events.where("timestamp is not null").groupBy(KEY, period).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def merge_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy(KEY, "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(periods: DataFrame, members: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """``member_id, silent_from, alert_at, returned_at`` of all silences of ``members`` up to the latest event of anyone."""
    latest = periods.agg(F.max("last").alias("latest"))
    following = F.lead("first").over(Window.partitionBy(KEY).orderBy("period"))
    ends = periods.join(members.select(KEY), KEY, "left_semi").select(
        KEY, F.col("last").alias("silent_from"), (F.col("last") + F.make_dt_interval(F.lit(days))).alias("alert_at"), following.alias("returned_at"))
    return ends.join(F.broadcast(latest), F.col("alert_at") <= F.col("latest")).where("returned_at is null or returned_at >= alert_at").drop("latest")


def read_alerts(spark: SparkSession, output: str, before_batch: int | None = None) -> DataFrame:
    """The alert table: every alert's latest state, without those withdrawn."""
    changes = spark.read.schema(CHANGES).parquet(f"{output}/changes")
    if before_batch is not None:
        changes = changes.where(F.col("batch_id") < before_batch)
    state = F.max_by(F.struct("alert_at", "returned_at", "withdrawn"), "batch_id").alias("state")
    return changes.groupBy(KEY, "silent_from").agg(state).where("not state.withdrawn").select(KEY, "silent_from", "state.alert_at", "state.returned_at")


def _alert_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Alerts that are new or have another return, and those that no longer hold."""
    known = before.select(KEY, "silent_from", F.col("returned_at").alias("was"), F.lit(True).alias("known"))
    both = now.withColumn("holds", F.lit(True)).join(known, [KEY, "silent_from"], "full")
    changed = both.where("known is null or holds is null or not returned_at <=> was")
    return changed.select(KEY, "silent_from", "alert_at", "returned_at", F.col("holds").isNull().alias("withdrawn"))


def start_silence_alerts(spark: SparkSession, app_path: str, web_path: str, members: DataFrame, paths: StreamPaths, days: int = SILENT_DAYS,
                         available_now: bool = True, files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY):
    """Start the stream that keeps the alerts in ``paths.output``; with ``available_now`` it reads what exists and stops.

    ``days`` and ``merge_every`` have to stay the same for as long as the output folder is used.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"{paths.output}/periods"
        stored = lambda since: session.read.schema(PERIODS).parquet(folder).where(F.col("batch_id").between(since, batch_id)).drop("batch_id")
        fresh = active_periods(batch, days)
        if batch_id and batch_id % merge_every == 0:
            fresh = merge_periods(stored(batch_id - merge_every).union(fresh))
        fresh.write.mode("append").parquet(f"{folder}/batch_id={batch_id}")
        now = silences(merge_periods(stored(batch_id - batch_id % merge_every)), members, days)
        before = read_alerts(session, paths.output, batch_id) if batch_id else now.limit(0)
        _alert_changes(now, before).write.mode("append").parquet(f"{paths.output}/changes/batch_id={batch_id}")

    events = log_stream(spark, app_path, "app", files_per_trigger).unionByName(log_stream(spark, web_path, "web", files_per_trigger))
    writer = events.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silence_alerts(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Training members' silences of 11 days or more, by a stream over the app and web logs that runs until caught up.

    Given the ``paths`` of an earlier run, it goes on where that one stopped.
    """
    paths = paths or new_stream_paths(spark, "silence-alerts")
    members = read_training_table(spark, data_dir, "churn_labels")
    query = start_silence_alerts(spark, table_path(data_dir, "app_usage"), table_path(data_dir, "web_visits"), members, paths)
    query.awaitTermination()  # raises what ended the stream, if it failed
    return read_alerts(spark, paths.output)
