"""Reader jobs: visits, interest profiles built from clicks, and clusters of readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import codes, days
from clickweave.operators import clusters, profiles, sessions
from clickweave.plans.profiles import interest_rows
from clickweave.session import materialize, run_dir
from clickweave.sources import storage, tables

PROFILE_LEVELS = {"channel_model": (codes.TAG_LEVEL_CHANNEL,), "channel_model_beta": (codes.TAG_LEVEL_SUBCHANNEL,),
                  "tag_model": codes.TAG_LEVELS_KEYWORD}


def reader_sessions(spark: SparkSession, root: str, gap_minutes: float = 30) -> DataFrame:
    """Visits of every known reader over the whole log, by the time at which actions happened."""
    raw = tables.load(spark, root, "raw_actions")
    return sessions.reader_sessions(raw.where(F.col("action").isin(*codes.INGEST_CODES)), gap_minutes)


def build_interest_profiles(spark: SparkSession, root: str, day: int = 20240317, folder: str | None = None) -> DataFrame:
    """Interest profiles from the clicks of the week that ends with ``day``, for feeds without an outside profile system.

    Stores one JSON profile per reader as the day's partition of the profile table
    in ``folder``, in the form that the feature exports read; a re-run replaces the
    day.  Returns the interests as rows.
    """
    raw = tables.load(spark, root, "raw_actions")
    week = raw.where(days.in_hours_of_days("hour_key", days.days_back(day, days.DAY_PRESETS["week"])))
    clicks = week.where((F.col("action") == codes.CLICK) & (F.col("user_id") != 0))
    tags = tables.load(spark, root, "item_tags").where(F.col("day") <= int(day))
    interests = materialize(profiles.interests_from_clicks(clicks, tags, PROFILE_LEVELS), "interests")
    storage.replace_partition(profiles.profile_documents(interests), folder or run_dir(spark, "interest_profiles"), {"day": int(day)})
    return interests.select("user_id", "model", "id", "clicks", "weight")


def cluster_readers(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, k: int = 10, table: str | None = None) -> DataFrame:
    """Group readers by their channel interests, to supply the labels of cluster reports; publishes the day's partition."""
    table = table or run_dir(spark, "reader_clusters")
    interests = materialize(interest_rows(spark, root, day), "interests")
    storage.replace_partition(clusters.cluster_readers(interests, k), table, {"day": int(day)})
    return storage.read_table(spark, table).where(F.col("day") == int(day)).select("user_id", "cluster")
