"""Streaming jobs over the stored action log: live counts and ingestion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import run_dir
from clickweave.streaming import action_counts, ingest


def action_log(root: str) -> str:
    """The action log as a pattern, which may name a single file as well as a folder of part files."""
    return f"{root}/raw_actions.{{parquet}}"


def stream_action_counts(spark: SparkSession, root: str, codes: Iterable[str] = action_counts.STREAM_CODES,
                         interval: str = "30 seconds", folder: str | None = None) -> DataFrame:
    """30-second message counts of the sub-streams in ``codes``, updated every ``interval`` while the log is read."""
    folder = folder or run_dir(spark, "stream_counts")
    counts = action_counts.window_counts(action_counts.read_action_stream(spark, action_log(root), stream_codes=codes))
    action_counts.finish_present(action_counts.start_counts(counts, f"{folder}/counts", f"{folder}/checkpoint", interval))
    return action_counts.read_counts(spark, f"{folder}/counts")


def stream_ingest_actions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the action log by event day, client retries once; returns rows and late rows per day.

    Given the ``folder`` of an earlier run, only files that are new since then are stored.
    """
    folder = folder or run_dir(spark, "stream_ingest")
    ingest.start_ingest(ingest.read_log(spark, action_log(root)), f"{folder}/actions", f"{folder}/checkpoint").awaitTermination()
    return ingest.stored_days(spark, f"{folder}/actions")
