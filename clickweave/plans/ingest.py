"""Ingest jobs: partition scans, the monthly snapshot and the enriched action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import codes, days
from clickweave.operators import actions
from clickweave.session import run_dir
from clickweave.sources import storage, tables


def scan_partitions(spark: SparkSession, root: str, hours: list[int] | None = None,
                    whole_table: bool = False) -> DataFrame:
    """The action log's rows of listed arrival hours (default the 24 hours of 20240315)."""
    raw = tables.load(spark, root, "raw_actions")
    if whole_table:
        return tables.scan_partitions(raw, None)
    return tables.scan_partitions(raw, hours if hours is not None else days.hours_of(codes.DEFAULT_DAY))


def scan_day_window(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                    offsets: tuple[int, ...] = days.DAY_PRESETS["look_back_8"]) -> DataFrame:
    """Item snapshot rows of the days at ``offsets`` before ``day`` (default the 8-day look-back)."""
    return tables.scan_day_window(tables.load(spark, root, "item_features"), day, offsets)


def scan_hour_window(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                     offsets: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Action-log rows that arrived in the 24 hours of the selected previous days."""
    return tables.scan_hour_window(tables.load(spark, root, "raw_actions"), day, offsets)


def scan_month_snapshot(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """The monthly user snapshot that applies to ``day``."""
    return tables.scan_month_snapshot(tables.load(spark, root, "users"), day)


def valid_users(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Distinct valid rows of the day's user snapshot."""
    return actions.valid_users(tables.scan_month_snapshot(tables.load(spark, root, "users"), day))


def enriched(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """The enriched action log of one day, as a lazy plan (nothing written)."""
    return actions.enrich_actions(tables.load(spark, root, "raw_actions"),
                                  tables.load(spark, root, "users"), day)


def enrich_actions(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                   table: str | None = None) -> DataFrame:
    """Build one day of the enriched action log and publish it as that day's partition.

    A re-run of the same day replaces its partition.  Returns the stored rows.
    """
    table = table or f"{run_dir(spark, 'enriched_actions')}"
    storage.replace_partition(enriched(spark, root, day), table, {"day": day})
    stored = storage.read_table(spark, table)
    return stored.where(F.col("day") == int(day)).select(*actions.ENRICHED_COLUMNS)


def stage_counts(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Rows surviving each enrichment step: scanned, codes, valid_users, joined."""
    return actions.stage_counts(tables.load(spark, root, "raw_actions"),
                                tables.load(spark, root, "users"), day)


def cohort_filter(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, gender: int = 2,
                  ages: tuple[int, int] = (16, 18), min_activity: float = 0.2) -> DataFrame:
    """A demographic cohort of the day's valid users with activity above ``min_activity``."""
    activity = tables.load(spark, root, "user_activity").where(F.col("day") == int(day))
    return actions.cohort_filter(valid_users(spark, root, day), activity, gender, ages, min_activity)
