"""Live counts of action-log messages in 30-second windows.

The log is read as a stream of files with a declared schema and filtered to
the listed sub-streams (action codes).  Counts are kept per event-time window
on ``ts``, aligned to the Unix epoch; no watermark is set, so late rows still
count in their own window (state holds one counter per window, which grows
with the time span covered, not with the number of rows).

Each micro-batch writes the windows it updated into its own folder of the
output table, keyed by batch id and overwritten on replay, so a restart from
the checkpoint never duplicates a batch.  ``read_counts`` resolves the table
to the latest count of every window.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave import codes
from clickweave.sources.tables import SCHEMAS

STREAM_CODES = (codes.RATE_EXPOSURE, codes.CLICK, codes.LABEL_EXPOSURE)


def read_action_stream(spark: SparkSession, source: str, glob: str | None = None,
                       stream_codes: Iterable[str] = STREAM_CODES,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the action log files under ``source``, keeping the listed sub-streams.

    Files may sit directly under ``source`` or in ``key=value`` partition
    folders (such as one folder per landed day).
    """
    reader = spark.readStream.schema(SCHEMAS["raw_actions"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    return stream.where(F.col("action").isin(list(stream_codes)))


def window_counts(stream: DataFrame, interval: str = "30 seconds") -> DataFrame:
    """Messages per epoch-aligned event-time window."""
    return (stream.groupBy(F.window("ts", interval).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"))


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(f"{output}/batch_id={int(batch_id)}"))
    return write


def start_counts(counts: DataFrame, output: str, checkpoint: str, interval: str | None = "30 seconds",
                 available_now: bool = False) -> StreamingQuery:
    """Start writing updated window counts; every ``interval`` of processing time, or once over what is there."""
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every window in the output table."""
    rows = spark.read.parquet(output)
    latest = F.max_by(F.struct("window_end", "messages"), "batch_id")
    return (rows.groupBy("window_start").agg(latest.alias("r"))
            .select("window_start", F.col("r.window_end").alias("window_end"), F.col("r.messages").alias("messages")))


def finish_present(query: StreamingQuery, poll_seconds: float = 0.1) -> None:
    """Let a timed query work through the files present at its start, then stop it.

    Its first batch begins at once and takes all of them, unless a limit of
    files per batch is set.
    """
    while query.isActive and not query.lastProgress:
        time.sleep(poll_seconds)
    query.stop()
    failure = query.exception()
    if failure:
        raise failure


def run_to_end(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
               stream_codes: Iterable[str] = STREAM_CODES, max_files_per_trigger: int | None = None) -> None:
    """Process every file present under ``source`` (resuming from the checkpoint), then stop."""
    counts = window_counts(read_action_stream(spark, source, glob, stream_codes, max_files_per_trigger))
    query = start_counts(counts, output, checkpoint, available_now=True)
    query.awaitTermination()


def read_topic_stream(spark: SparkSession, servers: str, topic: str, stream_ids: Iterable[str],
                      starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a message-bus topic, keeping the listed sub-stream ids (message keys).

    Yields ``(stream_id, payload, ts)`` with ``ts`` the broker timestamp, so
    ``window_counts`` applies unchanged.  Needs Spark's Kafka connector on the
    classpath; file streams (``read_action_stream``) need nothing extra.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return (raw.select(F.col("key").cast("string").alias("stream_id"), F.col("value").alias("payload"),
                       F.col("timestamp").alias("ts"))
            .where(F.col("stream_id").isin(list(stream_ids))))
