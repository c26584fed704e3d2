"""Intermediate tables of corpus jobs, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickweave.session import run_dir


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame that several steps read as compressed Parquet, and read it back.

    Later steps start from the files, so nothing is computed twice and a lost
    executor costs only its own tasks.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
