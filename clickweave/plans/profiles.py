"""Profile jobs: parsed profiles, interest tables, audiences and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import codes
from clickweave.operators import joins, profiles, reports
from clickweave.plans.ingest import enriched
from clickweave.plans.samples import labelled
from clickweave.session import run_dir
from clickweave.sources import storage, tables

CATALOG_DAY = 20240314


def smallest_channel_ids(spark: SparkSession, root: str, level: int = codes.CATALOG_CHANNEL,
                         n: int = 1, day: int | None = None) -> list[int]:
    """The ``n`` smallest ids of one catalog level (optionally of one snapshot day).

    The catalog is a bounded dimension, so reading a few ids to the driver
    to use as literal parameters is cheap.
    """
    cat = tables.load(spark, root, "channel_catalog").where(F.col("level") == level)
    if day is not None:
        cat = cat.where(F.col("day") == int(day))
    rows = cat.select("channel_id").distinct().orderBy("channel_id").limit(n).collect()
    return [int(r[0]) for r in rows]


def latest(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """The latest non-null profile per user up to ``day``."""
    return profiles.latest_profile(tables.load(spark, root, "profiles"), day)


def latest_profile(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """One interest profile per user: the most recent non-null one up to ``day``."""
    return latest(spark, root, day)


def profile_entries(spark: SparkSession, root: str) -> DataFrame:
    """The (id, weight) lists of every profile row, one row per model."""
    return profiles.profile_entries(tables.load(spark, root, "profiles"))


def interest_rows(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, width: int = 71) -> DataFrame:
    """Dense channel weights per user, as a lazy plan."""
    return profiles.interest_table(latest(spark, root, day), width)


def interest_table(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, width: int = 71,
                   table: str | None = None) -> DataFrame:
    """Widen channel profiles into dense weights by id and publish day D's partition."""
    table = table or run_dir(spark, "interest_table")
    storage.replace_partition(interest_rows(spark, root, day, width), table, {"day": day})
    return storage.read_table(spark, table).where(F.col("day") == int(day)).select("user_id", "weights")


def subinterest_ids(spark: SparkSession, root: str, n: int = 25) -> list[int]:
    """Default sub-channel subset: the ``n`` smallest level-2 ids of the first snapshot."""
    return smallest_channel_ids(spark, root, codes.CATALOG_SUBCHANNEL, n, CATALOG_DAY)


def subinterest_rows(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                     ids: list[int] | None = None) -> DataFrame:
    """Sub-channel weights over a fixed subset per user, as a lazy plan."""
    ids = ids if ids is not None else subinterest_ids(spark, root)
    return profiles.subinterest_table(latest(spark, root, day), ids)


def subinterest_table(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                      ids: list[int] | None = None, table: str | None = None) -> DataFrame:
    """Widen sub-channel profiles over a 25-id subset and publish day D's partition."""
    table = table or run_dir(spark, "subinterest_table")
    storage.replace_partition(subinterest_rows(spark, root, day, ids), table, {"day": day})
    return storage.read_table(spark, table).where(F.col("day") == int(day)).select("user_id", "weights")


def tag_affinity_count(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, level: int = 1) -> DataFrame:
    """Per user, how many profile tags belong to the day's keyword tags of one level."""
    tags = (tables.load(spark, root, "item_tags").where((F.col("tag_level") == level) & (F.col("day") == int(day)))
            .select("tag_id"))
    return profiles.tag_affinity_count(latest(spark, root, day), tags)


def audience(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
             subset: list[int] | None = None) -> DataFrame:
    """Users with a positive latest-profile weight on a channel of ``subset``."""
    subset = subset if subset is not None else smallest_channel_ids(spark, root, codes.CATALOG_CHANNEL, 25, CATALOG_DAY)
    return profiles.users_with_any_interest(latest(spark, root, day), subset)


def users_with_any_interest(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                            subset: list[int] | None = None) -> DataFrame:
    """Users whose profile gives a positive weight to a channel of the subset."""
    return audience(spark, root, day, subset)


def default_channel(spark: SparkSession, root: str) -> int:
    """The smallest channel id of the catalog."""
    return smallest_channel_ids(spark, root, codes.CATALOG_CHANNEL, 1)[0]


def audience_actions(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                     channel: int | None = None) -> DataFrame:
    """The day's enriched actions of users interested in one channel."""
    channel = channel if channel is not None else default_channel(spark, root)
    return joins.restrict_to_audience(enriched(spark, root, day), audience(spark, root, day, [channel]))


def restrict_to_audience(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                         channel: int | None = None) -> DataFrame:
    """Enriched actions of the day for users in an interest segment."""
    return audience_actions(spark, root, day, channel)


def interest_audiences(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                       segments: list[tuple[int, int]] | None = None, table: str | None = None) -> DataFrame:
    """Distinct users per numbered interest segment over the past week; publishes day D's partition."""
    if segments is None:
        ids = smallest_channel_ids(spark, root, codes.CATALOG_CHANNEL, 6, CATALOG_DAY)
        segments = list(zip(range(1, len(ids) + 1), ids))
    week = tables.scan_day_window(tables.load(spark, root, "profiles"), day, range(0, 7))
    rows = profiles.interest_audiences(week, segments)
    table = table or run_dir(spark, "interest_audiences")
    storage.replace_partition(rows, table, {"day": day})
    return (storage.read_table(spark, table).where(F.col("day") == int(day))
            .select(F.col("segment").cast("int"), F.col("channel_id").cast("long"), F.col("user_id").cast("long")))


def _pivot(spark: SparkSession, root: str, pivot: int | None) -> int:
    return pivot if pivot is not None else default_channel(spark, root)


def interest_segment_means(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                           pivot: int | None = None, width: int = 71) -> DataFrame:
    """User count and mean channel weights per segment of the pivot channel's weight."""
    pivot = _pivot(spark, root, pivot)
    weights = interest_rows(spark, root, day, width)
    return reports.segment_means(weights, F.col("weights")[pivot], "weights", width).select(
        F.col("segment").cast("int"), "users", "means")


def subinterest_segment_means(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                              pivot: int | None = None, width: int = 71) -> DataFrame:
    """Mean sub-channel weights per segment of the pivot channel's weight (users in both tables)."""
    pivot = _pivot(spark, root, pivot)
    ids = subinterest_ids(spark, root)
    both = (interest_rows(spark, root, day, width).select("user_id", F.col("weights")[pivot].alias("w"))
            .join(subinterest_rows(spark, root, day, ids), "user_id", "inner"))
    return reports.segment_means(both, F.col("w"), "weights", len(ids), include_all=False).select(
        F.col("segment").cast("int"), "users", "means")


def cluster_profile(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, width: int = 71,
                    table: str | None = None) -> DataFrame:
    """Sum, mean, max and min of every channel weight per user cluster; publishes day D's partition.

    Cluster labels are each user's strongest channel (-1 for all-zero users).
    """
    weights = interest_rows(spark, root, day, width)
    assigned = weights.withColumn("cluster", reports.cluster_of(F.col("weights")))
    rows = reports.cluster_profile(assigned, "weights", width)
    table = table or run_dir(spark, "cluster_profile")
    storage.replace_partition(rows, table, {"day": day})
    return (storage.read_table(spark, table).where(F.col("day") == int(day))
            .select(F.col("cluster").cast("int"), "stat", "values"))


def audience_demographics(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                          channel: int | None = None) -> DataFrame:
    """Distinct audience users who acted that day, in total and by gender, age band and city level."""
    acts = audience_actions(spark, root, day, channel)
    levels = tables.load(spark, root, "cities").select("city_id", "city_level").distinct()
    rows = acts.join(levels, "city_id", "left").select("user_id", "gender", "age_band", "city_level")
    return reports.audience_breakdown(rows, distinct_users=True).withColumnRenamed("n", "users")


def audience_activity(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                      channel: int | None = None, label: int = 1) -> DataFrame:
    """An audience's labelled sample rows of one label, in total and by gender, age band and city level."""
    channel = channel if channel is not None else default_channel(spark, root)
    s = labelled(spark, root, day).where(F.col("label") == label)
    s = joins.restrict_to_audience(s, audience(spark, root, day, [channel]))
    levels = tables.load(spark, root, "cities").select("city_id", "city_level").distinct()
    rows = s.join(levels, "city_id", "left").select("user_id", "gender", "age_band", "city_level")
    return reports.audience_breakdown(rows, distinct_users=False).withColumnRenamed("n", "rows")


