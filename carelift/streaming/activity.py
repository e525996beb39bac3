"""Per-member app and web activity totals, maintained while the logs arrive as streams.

Both logs are read with Structured Streaming file sources and unioned into one
stream of (member_id, channel, timestamp). A single streaming aggregation keyed
by member_id keeps, in the state store, the row counts, the latest timestamp
and the set of active calendar days per channel (bounded by the days a member
was active). In update mode each micro-batch emits only the members it changed;
``foreachBatch`` writes them to the output table under the batch's id, replacing
that batch's folder if a retried batch runs again. Reading the table keeps each
member's row from its latest batch, which is the upsert.

Progress (source offsets and aggregation state) lives in the checkpoint folder,
so a restarted query resumes where it stopped without counting a row twice.
Nothing is dropped for lateness: there is no watermark, every row counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from ..session import scratch_path
from ..sources.tables import table_path

KEY = "member_id"
OUTPUT_COLUMNS = ("member_id", "app_sessions", "web_visits", "app_active_days", "web_active_days",
                  "last_app_ts", "last_web_ts")

LOG_SCHEMA = StructType([StructField(KEY, LongType()), StructField("timestamp", TimestampNTZType())])


@dataclass(frozen=True)
class StreamPaths:
    """Where the stream keeps its progress and writes its upserts."""

    checkpoint: str
    output: str


def new_stream_paths(spark: SparkSession, name: str = "activity-stream") -> StreamPaths:
    root = scratch_path(spark, name)
    return StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def _as_pattern(path: str) -> str:
    """A pattern that only ``path`` matches. A stream reads files and folders alike by patterns, but only folders by name."""
    path = path.rstrip("/")
    return path if set("*?[{") & set(path) else f"{path[:-1]}[{path[-1]}]"


def log_stream(spark: SparkSession, path: str, channel: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_as_pattern(path)).select(KEY, F.lit(channel).alias("channel"), "timestamp")


def activity_aggregation(events: DataFrame) -> DataFrame:
    """Per-member running totals over a (member_id, channel, timestamp) stream or table."""
    app = F.col("channel") == "app"
    web = F.col("channel") == "web"
    day = F.to_date("timestamp")
    return events.groupBy(KEY).agg(
        F.count(F.when(app, 1)).alias("app_sessions"),
        F.count(F.when(web, 1)).alias("web_visits"),
        F.collect_set(F.when(app, day)).alias("app_days"),
        F.collect_set(F.when(web, day)).alias("web_days"),
        F.max(F.when(app, F.col("timestamp"))).alias("last_app_ts"),
        F.max(F.when(web, F.col("timestamp"))).alias("last_web_ts"),
    )


def _finish(agg: DataFrame) -> DataFrame:
    return agg.select(KEY, F.col("app_sessions").cast("long"), F.col("web_visits").cast("long"),
                      F.size("app_days").cast("long").alias("app_active_days"),
                      F.size("web_days").cast("long").alias("web_active_days"),
                      "last_app_ts", "last_web_ts")


def _upsert_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = _finish(batch).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        # Overwriting only this batch's partition makes a replayed batch idempotent.
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output))
    return write


def start_activity_stream(spark: SparkSession, app_path: str, web_path: str, paths: StreamPaths,
                          available_now: bool = True, files_per_trigger: int | None = None):
    """Start the streaming query; with ``available_now`` it processes what exists and stops."""
    events = log_stream(spark, app_path, "app", files_per_trigger).unionByName(
        log_stream(spark, web_path, "web", files_per_trigger))
    writer = (activity_aggregation(events).writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint).foreachBatch(_upsert_batch(paths.output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_activity_table(spark: SparkSession, output: str) -> DataFrame:
    """The upserted output: each member's row from the latest batch that changed it."""
    rows = spark.read.parquet(output)
    latest = rows.groupBy(KEY).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [KEY, "batch_id"]).select(*OUTPUT_COLUMNS)


def activity_totals(events: DataFrame) -> DataFrame:
    """The same totals computed in one batch over whole tables (the stream's fixed point)."""
    return _finish(activity_aggregation(events))


def activity_stream_summary(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Run the activity stream over the app and web logs until caught up, then read the output table."""
    paths = paths or new_stream_paths(spark)
    query = start_activity_stream(spark, table_path(data_dir, "app_usage"), table_path(data_dir, "web_visits"), paths)
    query.awaitTermination()  # raises what ended the stream, if it failed
    return read_activity_table(spark, paths.output)

