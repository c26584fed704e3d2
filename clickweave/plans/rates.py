"""Rate jobs: segment click, like and comment rates, algorithm rates and weekly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave import codes, days
from clickweave.functions import profiles as pf
from clickweave.operators import actions, attribution, daily, experiments, profiles, rates
from clickweave.operators.reports import ACTIVITY_EDGES, bin_of
from clickweave.plans.ingest import enriched
from clickweave.session import run_dir
from clickweave.sources import storage, tables

RATE_KINDS = ("click", "like", "comment")


def segment_rates(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Click, like and comment rate rows of one day, as a lazy plan."""
    e = enriched(spark, root, day)
    channels = rates.item_channels(tables.load(spark, root, "item_tags"), day)
    inter = tables.scan_day_hours(tables.load(spark, root, "interactions"), day)
    snapshot = tables.scan_month_snapshot(tables.load(spark, root, "users"), day)
    return rates.segment_rates(e, inter, snapshot, channels, day)


def publish_segment_rates(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                          folder: str | None = None) -> DataFrame:
    """Rebuild the day's partition of the click, like and comment rate tables.

    The three kinds come from one plan, materialised once, then each kind
    replaces day D of its own table.  Returns the stored rows of all three.
    """
    folder = folder or run_dir(spark, "segment_rates")
    staged = f"{folder}/staged/day={day}"
    segment_rates(spark, root, day).write.mode("overwrite").parquet(staged)
    stage = spark.read.parquet(staged)
    out = None
    for kind in RATE_KINDS:
        table = f"{folder}/{kind}_rate"
        storage.replace_partition(stage.where(F.col("kind") == kind).drop("day"), table, {"day": day})
        part = storage.read_table(spark, table).where(F.col("day") == int(day))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("day", F.col("day").cast("long")).select(*rates.RATE_COLUMNS)


def click_rate_by_algorithm(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Click rate per (gender, age band, algorithm): the algorithm-rate table samples join."""
    return rates.click_rate_by_algorithm(enriched(spark, root, day))


def weekly_channel_click_rates(spark: SparkSession, root: str, first_day: int = 20240311,
                               last_day: int = 20240317) -> DataFrame:
    """Daily click rate per channel over a week, with the change from the day before.

    All days come from one day-keyed plan: each action row's day is its
    arrival day and joins the snapshot of that day's month, so the log is
    scanned and joined once for the week rather than once per day.
    """
    week = []
    d = first_day
    while d <= last_day:
        week.append(d)
        d = days.shift(d, 1)
    e = daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"), week,
                          (codes.CLICK, codes.RATE_EXPOSURE), actions.ENRICHED_COLUMNS)
    rows = rates.daily_channel_rates(e, tables.load(spark, root, "item_tags"))
    return rates.with_previous_day_change(rows, first_day)


def _week(first_day: int, last_day: int) -> list[int]:
    out, d = [], first_day
    while d <= last_day:
        out.append(d)
        d = days.shift(d, 1)
    return out


def channel_ctr_by_hour(spark: SparkSession, root: str, first_day: int = 20240311,
                        last_day: int = 20240317) -> DataFrame:
    """Click rate per channel and hour of day (arrival hour) over a week of enriched actions.

    Shows when each channel is read.  An item counts in a channel from the
    day its channel tag first appears; cells need clicks and exposures.
    """
    e = daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"),
                          _week(first_day, last_day), (codes.CLICK, codes.RATE_EXPOSURE), actions.ENRICHED_COLUMNS)
    tags = (tables.load(spark, root, "item_tags").where(F.col("tag_level") == codes.TAG_LEVEL_CHANNEL)
            .groupBy(F.trim("item_id").try_cast("long").alias("item_id"), F.col("tag_id").alias("channel_id"))
            .agg(F.min("day").alias("first_day")))
    return (e.join(tags, "item_id", "inner").where(F.col("first_day") <= F.col("day"))
            .groupBy("channel_id", (F.col("hour_key") % 100).cast("int").alias("hour"))
            .agg(F.count_if(F.col("action") == codes.CLICK).alias("clicks"),
                 F.count_if(F.col("action") == codes.RATE_EXPOSURE).alias("exposures"))
            .where((F.col("clicks") > 0) & (F.col("exposures") > 0))
            .withColumn("rate", F.col("clicks") / F.col("exposures")))


def item_freshness_ctr(spark: SparkSession, root: str, first_day: int = 20240311,
                       last_day: int = 20240317) -> DataFrame:
    """Click rate by item age: calendar days between the action day and the item's first snapshot day.

    Shows how fast articles go stale.  Items without a snapshot are left out;
    an age exists where it has both clicks and exposures.
    """
    e = daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"),
                          _week(first_day, last_day), (codes.CLICK, codes.RATE_EXPOSURE), actions.ENRICHED_COLUMNS)
    first = tables.load(spark, root, "item_features").groupBy("item_id").agg(F.min("day").alias("first_day"))
    age = F.datediff(daily.key_to_date("day"), daily.key_to_date("first_day")).cast("int")
    return (e.join(first, "item_id", "inner").groupBy(age.alias("age_days"))
            .agg(F.count_if(F.col("action") == codes.CLICK).alias("clicks"),
                 F.count_if(F.col("action") == codes.RATE_EXPOSURE).alias("exposures"))
            .where((F.col("clicks") > 0) & (F.col("exposures") > 0))
            .withColumn("rate", F.col("clicks") / F.col("exposures")))


def item_ctr_decay_by_channel(spark: SparkSession, root: str, first_day: int = 20240311,
                              last_day: int = 20240317) -> DataFrame:
    """Click rate by channel and item age in days, to compare how fast each channel's articles go stale.

    An item's age counts from its first snapshot; actions before it, and items
    without one, are left out.  Actions are counted per item and day before any join,
    so a viral article is one row a day.
    """
    e = daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"),
                          _week(first_day, last_day), (codes.CLICK, codes.RATE_EXPOSURE), ("item_id", "action"))
    counts = e.groupBy("day", "item_id").agg(F.count_if(F.col("action") == codes.CLICK).alias("clicks"),
                                             F.count_if(F.col("action") == codes.RATE_EXPOSURE).alias("exposures"))
    first = tables.load(spark, root, "item_features").groupBy("item_id").agg(F.min("day").alias("born"))
    tags = (tables.load(spark, root, "item_tags").where(F.col("tag_level") == codes.TAG_LEVEL_CHANNEL)
            .groupBy(F.trim("item_id").try_cast("long").alias("item_id"), F.col("tag_id").alias("channel_id"))
            .agg(F.min("day").alias("tagged")))
    age = F.datediff(daily.key_to_date("day"), daily.key_to_date("born")).cast("int")
    return (counts.join(first, "item_id").join(tags, "item_id").where("day >= born and day >= tagged")
            .groupBy("channel_id", age.alias("age_days")).agg(F.sum("clicks").alias("clicks"), F.sum("exposures").alias("exposures"))
            .where("clicks > 0 and exposures > 0").withColumn("rate", F.col("clicks") / F.col("exposures")))


def user_engagement_cohorts(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Users of the day grouped by activity-level bin: users, clicks, rate exposures, click rate and share of
    label exposures.

    Bins are the left-closed activity bins of the label histogram (<0.5, [0.5, 1), [1, 2) .. [8, 9), >= 9);
    a user with two activity rows that day counts in each of their bins.
    """
    e = enriched(spark, root, day).where(F.col("action").isin(codes.CLICK, codes.RATE_EXPOSURE, codes.LABEL_EXPOSURE))
    act = (tables.load(spark, root, "user_activity").where((F.col("day") == int(day)) & F.col("active_level").isNotNull())
           .select("user_id", bin_of("active_level", ACTIVITY_EDGES).alias("bin")).distinct())
    rows = e.join(act, "user_id", "inner")
    per_bin = rows.groupBy("bin").agg(
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("action") == codes.CLICK).alias("clicks"),
        F.count_if(F.col("action") == codes.RATE_EXPOSURE).alias("exposures"),
        F.count_if(F.col("action") == codes.LABEL_EXPOSURE).alias("label_exposures"))
    total = F.sum("label_exposures").over(Window.partitionBy())
    return per_bin.select(
        F.col("bin").cast("int"), F.col("users").cast("long"), "clicks", "exposures",
        F.try_divide(F.col("clicks").cast("double"), F.col("exposures").cast("double")).alias("click_rate"),
        F.try_divide(F.col("label_exposures").cast("double"), total.cast("double")).alias("label_exposure_share"))


def source_account_ctr(spark: SparkSession, root: str, first_day: int = 20240311,
                       last_day: int = 20240317) -> DataFrame:
    """Per publishing account: items acted on, clicks, exposures and click rate over a week, with the mean
    quality score of the account's item snapshots dated in that week.

    Ranks accounts.  An item belongs to the accounts named by its snapshots;
    an account is reported when it has both clicks and exposures.
    """
    week = _week(first_day, last_day)
    e = daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"), week,
                          (codes.CLICK, codes.RATE_EXPOSURE), actions.ENRICHED_COLUMNS)
    snaps = tables.load(spark, root, "item_features").where(F.col("day").between(first_day, last_day))
    owners = tables.load(spark, root, "item_features").select("item_id", "source_id").distinct()
    quality = snaps.groupBy("source_id").agg(F.avg("quality_score").alias("mean_quality"))
    counts = (e.join(owners, "item_id", "inner").groupBy("source_id")
              .agg(F.countDistinct("item_id").alias("items"),
                   F.count_if(F.col("action") == codes.CLICK).alias("clicks"),
                   F.count_if(F.col("action") == codes.RATE_EXPOSURE).alias("exposures"))
              .where((F.col("clicks") > 0) & (F.col("exposures") > 0)))
    return counts.join(quality, "source_id", "left").select(
        "source_id", "items", "clicks", "exposures", (F.col("clicks") / F.col("exposures")).alias("rate"),
        "mean_quality")


def channel_rate_anomalies(spark: SparkSession, root: str, first_day: int = 20240311, last_day: int = 20240317,
                           threshold: float = 3.0) -> DataFrame:
    """Hours whose channel click rate departs from the channel's weekly mean by more than ``threshold``
    sample standard deviations, for monitoring the feed.

    Hourly cells need clicks and exposures; the mean and deviation are over
    a channel's cells of the week (one channel's cells are at most 24 per
    day, so the per-channel window is bounded).
    """
    e = daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"),
                          _week(first_day, last_day), (codes.CLICK, codes.RATE_EXPOSURE), actions.ENRICHED_COLUMNS)
    tags = (tables.load(spark, root, "item_tags").where(F.col("tag_level") == codes.TAG_LEVEL_CHANNEL)
            .groupBy(F.trim("item_id").try_cast("long").alias("item_id"), F.col("tag_id").alias("channel_id"))
            .agg(F.min("day").alias("first_day")))
    cells = (e.join(tags, "item_id", "inner").where(F.col("first_day") <= F.col("day"))
             .groupBy("channel_id", "hour_key")
             .agg(F.count_if(F.col("action") == codes.CLICK).alias("clicks"),
                  F.count_if(F.col("action") == codes.RATE_EXPOSURE).alias("exposures"))
             .where((F.col("clicks") > 0) & (F.col("exposures") > 0))
             .withColumn("rate", F.col("clicks") / F.col("exposures")))
    per_channel = Window.partitionBy("channel_id")
    scored = (cells.withColumn("mean_rate", F.avg("rate").over(per_channel))
              .withColumn("sd_rate", F.stddev_samp("rate").over(per_channel))
              .withColumn("z", F.try_divide(F.col("rate") - F.col("mean_rate"), F.col("sd_rate"))))
    return scored.where(F.abs("z") > threshold).select(
        "channel_id", "hour_key", "clicks", "exposures", "rate", "mean_rate", "sd_rate", "z")


def click_rate_by_interest(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """The day's click rate by readers' interest in the article's channel, from profiles as of the day before.

    Profiles of the day itself would already know its clicks.
    """
    latest = profiles.latest_profile(tables.load(spark, root, "profiles"), days.shift(day, -1))
    entries = pf.with_entries(latest.select("user_id", "profile"), {"entries": "channel_model"})
    return rates.click_rate_by_interest(enriched(spark, root, day), rates.item_channels(tables.load(spark, root, "item_tags"), day), entries)


def strategy_experiment(spark: SparkSession, root: str, first_day: int = 20240311, last_day: int = 20240317) -> DataFrame:
    """Click rate of each recommender strategy over a week, with its standard error over readers."""
    e = daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"), _week(first_day, last_day),
                          (codes.CLICK, codes.RATE_EXPOSURE), ("user_id", "action", "strategy_id", "age_band"))
    return experiments.strategy_rates(e)


def attribute_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the reader's latest earlier exposure of the article and the time between them."""
    return attribution.attribute_clicks(tables.load(spark, root, "raw_actions"))
