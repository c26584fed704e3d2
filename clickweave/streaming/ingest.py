"""Ingest the live action log into a table partitioned by event day.

The log is read as a stream of files.  Clients send a row again when they get no
answer, so rows that are identical in every column are stored once, however
far apart they arrive.  The stream keeps a 128-bit key of every row it has
stored; Spark holds these keys in RocksDB on the executors' disks and saves
them in the checkpoint.  No watermark ends them: nothing is dropped for being late.

Rows go to the day on which they happened.  The file sink records which files
belong to finished batches, so a job that stops anywhere and starts again from its
checkpoint neither loses a row nor stores one twice.  Read the table through Spark
(``spark.read.parquet``), which honours that record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_log(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The action log's files under ``source`` as a stream, all actions included."""
    reader = spark.readStream.schema(SCHEMAS["raw_actions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def without_retries(rows: DataFrame) -> DataFrame:
    """One of each set of identical rows; null equals null and nothing else."""
    # hashes skip nulls, so the places of nulls are hashed as well
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in rows.columns])
    keys = {f"_key{i}": F.xxhash64(F.lit(i), nulls, *rows.columns) for i in (1, 2)}
    return rows.withColumns(keys).dropDuplicates(list(keys)).drop(*keys)


def event_hour(ts: Column) -> Column:
    """The UTC hour of a timestamp as a ``yyyyMMddHH`` key, whatever the session's time zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return F.date_format(day, "yyyyMMdd").cast("long") * 100 + F.floor(F.pmod(seconds, F.lit(86400)) / 3600)


def start_ingest(log: DataFrame, table: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Store new rows under their event ``day``: every ``interval`` of processing time, or once over what is there."""
    rows = without_retries(log).withColumn("day", F.floor(event_hour(F.col("ts")) / 100).cast("long"))
    writer = (rows.writeStream.format("parquet").partitionBy("day").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    spark = log.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a stream copies the settings when it starts
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stored_days(spark: SparkSession, table: str) -> DataFrame:
    """Rows per event day of the stored log, and how many of them arrived in a later hour than they happened."""
    rows = spark.read.parquet(table)
    return rows.groupBy(F.col("day").cast("long").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(event_hour(F.col("ts")) < F.col("hour_key")).alias("late"))
