"""Streaming jobs over tracker drop files.

Session records land as Parquet files in a folder (``WEB_SESSIONS_SCHEMA``),
JSON drop lines as Parquet files of ``FEED_SCHEMA``. Every job:

* reads the folder as a file stream with a fixed schema, oldest file first,
  a bounded number of files per micro-batch;
* keeps its progress (and any aggregation state) in a checkpoint folder, so
  a stopped job started again on the same folders resumes where it stopped
  and counts every file exactly once;
* runs until the files present at start are processed (``availableNow``);
  an always-on deployment starts the same query with a processing-time
  trigger instead.

Aggregating jobs let Spark keep the running per-key totals in its state
store (one row per page path or device, not per session)
and, after each micro-batch, rewrite the small result table from those
totals. Row outputs go to file sinks or to folders named after the
micro-batch id, both of which a replayed micro-batch overwrites rather than
duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelworks.functions import parse_event_ts, utc_instant
from funnelworks.operators import gold, quality
from funnelworks.operators.ingest import JUDGED_COLUMNS, judge_lines
from funnelworks.operators.silver import clean_sessions
from funnelworks.sources.tables import (
    FEED_SCHEMA, RAW_SESSIONS_SCHEMA, SESSION_FIELDS, WEB_SESSIONS_SCHEMA, conform,
)


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its state and outputs.

    ``checkpoints``: progress and state of each query of the job.
    ``tables``: the job's output tables, one folder each.
    Both must be on storage every executor and a restarted driver can reach.
    """

    root: str

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def session_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Tracker session records from the Parquet files landing in a folder, oldest first."""
    return (spark.readStream.schema(WEB_SESSIONS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """JSON drop lines from the Parquet files landing in a folder, oldest first."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def start(writer: DataStreamWriter, checkpoint: str, name: str) -> StreamingQuery:
    """Start a query over what has landed."""
    return writer.queryName(name).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def drain(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Start a query over what has landed and wait until it is processed; its failure is raised."""
    start(writer, checkpoint, name).awaitTermination()


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def silver_stream(sessions: DataFrame) -> DataFrame:
    """Silver rows of a session stream; the load time is the micro-batch's time."""
    return clean_sessions(conform(sessions, RAW_SESSIONS_SCHEMA))


def run_gold(sessions: DataFrame, pages: DataFrame, folders: StreamFolders) -> DataFrame:
    """Append silver rows per micro-batch and keep gold funnel metrics current.

    Two queries read the stream side by side: a file sink appends silver rows (its
    commit log makes a replayed micro-batch invisible twice), and an aggregation
    keeps per-page partial sums in the state store, rewriting gold from them
    and the current clean pages after every micro-batch. No watermark: late
    rows still count.
    """
    silver = silver_stream(sessions)
    appending = start(silver.writeStream.format("parquet").option("path", folders.table("clean_sessions"))
                      .outputMode("append"), folders.checkpoint("clean_sessions"), "stream_silver")

    gold_path = folders.table("gold_funnel_metrics")

    def publish(parts: DataFrame, _epoch: int) -> None:
        _overwrite(gold.funnel_metrics_from_partials(parts, pages), gold_path)

    drain(gold.partials(silver, "page").writeStream.outputMode("complete").foreachBatch(publish),
          folders.checkpoint("gold_funnel_metrics"), "stream_gold")
    appending.awaitTermination()
    spark = sessions.sparkSession
    return gold.in_funnel_order(spark.read.parquet(gold_path))


def run_device_metrics(sessions: DataFrame, folders: StreamFolders) -> DataFrame:
    """Keep gold device metrics current from per-device partial sums in the state store."""
    path = folders.table("gold_device_metrics")

    def publish(parts: DataFrame, _epoch: int) -> None:
        _overwrite(gold.device_metrics_from_partials(parts, "device"), path)

    drain(gold.partials(silver_stream(sessions), "device").writeStream.outputMode("complete")
          .foreachBatch(publish), folders.checkpoint("gold_device_metrics"), "stream_device_metrics")
    return gold.by_volume(sessions.sparkSession.read.parquet(path))


def run_dq_report(sessions: DataFrame, pages: DataFrame, folders: StreamFolders) -> DataFrame:
    """Keep the four data-quality percentages current.

    The state store holds the report's counts per page path; after each
    micro-batch those counts are matched to the clean page paths and stored
    (counts, not percentages). The report is formed from the stored counts.
    """
    counts_path = folders.table("dq_counts")
    raw = conform(sessions, RAW_SESSIONS_SCHEMA)

    def publish(per_path: DataFrame, _epoch: int) -> None:
        _overwrite(quality.orphan_counts(per_path, pages), counts_path)

    drain(raw.groupBy("page").agg(*quality.indicator_counts(raw)).writeStream.outputMode("complete")
          .foreachBatch(publish), folders.checkpoint("dq_counts"), "stream_dq_report")
    return quality.report_from_counts(sessions.sparkSession.read.parquet(counts_path))


def run_dedupe(sessions: DataFrame, folders: StreamFolders, redelivery_window: str = "7 days") -> DataFrame:
    """Session records without re-delivered session ids, with bounded state.

    A session id is remembered for ``redelivery_window`` of arrival time past
    the latest arrival seen; a re-delivery within that window is dropped and
    the id's state is then released. Records without a session_id are left
    out, as silver leaves them out.
    """
    keyed = sessions.where(F.col("session_id").isNotNull())
    unique = (keyed.withWatermark("received_at", redelivery_window)
              .dropDuplicatesWithinWatermark(["session_id"]))
    path = folders.table("unique_sessions")
    drain(unique.writeStream.format("parquet").option("path", path).outputMode("append"),
          folders.checkpoint("unique_sessions"), "stream_dedupe")
    return sessions.sparkSession.read.parquet(path)


def run_hourly_sessions(sessions: DataFrame, folders: StreamFolders, lateness: str = "2 hours") -> DataFrame:
    """Sessions and conversions per event-time hour, each hour closed after ``lateness``.

    Event time is the parsed time text read as UTC, or the time of receipt where
    that is earlier: a browser clock running ahead must not close hours that others
    still report for. Rows without a parsed time are not counted. An hour is written once the largest event time seen passes its
    end by the allowance; rows for an hour already closed are dropped by
    the watermark, which keeps the state to the open hours only.
    """
    event_ts = parse_event_ts(F.col("ts"))
    # The filter takes the parsed time itself: a filter would parse the text anew for every part of the instant.
    timed = sessions.where(event_ts.isNotNull()).select(F.least(utc_instant(event_ts), "received_at").alias("event_time"), "converted")
    hourly = (timed.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("converted")).alias("conversions"))
              .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                      "sessions", "conversions"))
    path = folders.table("hourly_sessions")
    drain(hourly.writeStream.format("parquet").option("path", path).outputMode("append"),
          folders.checkpoint("hourly_sessions"), "stream_hourly_sessions")
    return sessions.sparkSession.read.parquet(path)


def run_feed_ingest(feed: DataFrame, folders: StreamFolders) -> DataFrame:
    """Judge drop lines as they land: kept rows to bronze, every other line to quarantine.

    Each micro-batch is judged once and written to folders named after its
    id, so a micro-batch replayed after a restart replaces its own output.
    Kept rows carry their source line and line number for lineage. Returns
    kept and rejected lines together, one row per line, in the lenient-load
    columns.
    """
    bronze_path, quarantine_path = folders.table("raw_sessions"), folders.table("quarantine")

    def split(lines: DataFrame, epoch: int) -> None:
        judged = judge_lines(lines).persist()
        try:
            judged.where(F.col("reject_reason").isNull()) \
                .select("line_no", "batch_id", "line", *SESSION_FIELDS) \
                .write.mode("overwrite").parquet(f"{bronze_path}/epoch={epoch}")
            judged.where(F.col("reject_reason").isNotNull()) \
                .select("line_no", "batch_id", "file_name", "line", "reject_reason") \
                .write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}")
        finally:
            judged.unpersist()

    drain(feed.writeStream.foreachBatch(split), folders.checkpoint("feed_ingest"), "stream_feed_ingest")
    spark = feed.sparkSession
    kept = spark.read.parquet(bronze_path).select(
        "line_no", "batch_id", "line", F.lit(None).cast("string").alias("reject_reason"), *SESSION_FIELDS)
    rejected = spark.read.parquet(quarantine_path).select(
        "line_no", "batch_id", "line", "reject_reason",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SESSIONS_SCHEMA.fields])
    return kept.unionByName(rejected).select(*JUDGED_COLUMNS)
