"""Segment click, like and comment rates.

A rate cell is (age band, gender, channel) or (gender, age band, algorithm).
Counts are of events, not users; a cell exists only where both its numerator
and denominator are positive, and rates may exceed 1.  Each rate table is one
grouped aggregate over one scan, with partial aggregation before the shuffle,
so a hot user or article only inflates map-side counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave import codes
from clickweave import days as _days
from clickweave.functions.columns import age_band, json_field
from clickweave.functions.profiles import last_weight

RATE_COLUMNS = ("day", "kind", "age_band", "gender", "channel_id", "numerator", "denominator", "rate")


def item_channels(item_tags: DataFrame, day: int | None = None,
                  level: int = codes.TAG_LEVEL_CHANNEL) -> DataFrame:
    """Distinct (item_id, channel_id, content_id, source_id) of channel-level tags up to a day.

    The text item id is trimmed and read as an integer.  An item with two
    channels appears twice and counts in both.
    """
    tags = item_tags.where(F.col("tag_level") == level)
    if day is not None:
        tags = tags.where(F.col("day") <= int(day))
    return tags.select(F.trim("item_id").try_cast("long").alias("item_id"),
                       F.col("tag_id").alias("channel_id"), "content_id", "source_id")


def channel_pairs(channels: DataFrame, key: str) -> DataFrame:
    """Distinct (key, channel_id) pairs of channel-tagged items."""
    return channels.select(key, "channel_id").where(F.col(key).isNotNull()).distinct()


def _cells(df: DataFrame) -> DataFrame:
    return df.where(F.col("gender").isin(list(codes.RATE_GENDERS))
                    & F.col("age_band").isin(list(codes.RATE_AGE_BANDS)))


def click_counts(enriched: DataFrame, channels: DataFrame,
                 click: str = codes.CLICK, exposure: str = codes.RATE_EXPOSURE) -> DataFrame:
    """Clicks and rate exposures per (age band, gender, channel) cell, zero cells included."""
    items = channel_pairs(channels, "item_id")
    events = _cells(enriched.where(F.col("action").isin(click, exposure))
                    .select("item_id", "action", "gender", "age_band"))
    return (events.join(items, "item_id", "inner")
            .groupBy("age_band", "gender", "channel_id")
            .agg(F.count_if(F.col("action") == click).alias("clicks"),
                 F.count_if(F.col("action") == exposure).alias("exposures")))


def click_rate(enriched: DataFrame, channels: DataFrame, day: int,
               click: str = codes.CLICK, exposure: str = codes.RATE_EXPOSURE) -> DataFrame:
    """Click rate per cell: clicks / rate exposures."""
    c = click_counts(enriched, channels, click, exposure).where(
        (F.col("clicks") > 0) & (F.col("exposures") > 0))
    return c.select(F.lit(int(day)).alias("day"), F.lit("click").alias("kind"), "age_band", "gender",
                    "channel_id", F.col("clicks").alias("numerator"),
                    F.col("exposures").alias("denominator"),
                    (F.col("clicks") / F.col("exposures")).alias("rate"))


def interaction_counts(interactions: DataFrame, snapshot: DataFrame, channels: DataFrame,
                       kind: int, match_on: str) -> DataFrame:
    """Interactions of one type per cell, matched to channel-tagged items by ``match_on``.

    Demographics come from snapshot users with a recent login; the item
    reference must equal the item's ``content_id`` (likes) or ``source_id``
    (comments) exactly.
    """
    items = channel_pairs(channels, match_on)
    people = (snapshot.where(F.col("recent_login_count") > 0).distinct()
              .select("user_id", "gender", "age"))
    acts = (interactions.where(F.col("type") == kind)
            .select("user_id", F.col("item_ref").alias(match_on))
            .join(people, "user_id", "inner")
            .withColumn("age_band", age_band("age")))
    return (_cells(acts).join(items, match_on, "inner")
            .groupBy("age_band", "gender", "channel_id").agg(F.count(F.lit(1)).alias("numerator")))


def interaction_rate(counts: DataFrame, clicks: DataFrame, day: int, kind: str) -> DataFrame:
    """Interactions per click in each cell where both are positive."""
    c = clicks.select("age_band", "gender", "channel_id", F.col("clicks").alias("denominator"))
    return (counts.join(c, ["age_band", "gender", "channel_id"], "inner")
            .where((F.col("numerator") > 0) & (F.col("denominator") > 0))
            .select(F.lit(int(day)).alias("day"), F.lit(kind).alias("kind"), "age_band", "gender",
                    "channel_id", "numerator", "denominator",
                    (F.col("numerator") / F.col("denominator")).alias("rate")))


def segment_rates(enriched: DataFrame, interactions_of_day: DataFrame, snapshot: DataFrame,
                  channels: DataFrame, day: int) -> DataFrame:
    """Click, like and comment rate rows of one day, tagged by ``kind``."""
    clicks = click_counts(enriched, channels)
    click_rows = (clicks.where((F.col("clicks") > 0) & (F.col("exposures") > 0))
                  .select(F.lit(int(day)).alias("day"), F.lit("click").alias("kind"), "age_band", "gender",
                          "channel_id", F.col("clicks").alias("numerator"), F.col("exposures").alias("denominator"),
                          (F.col("clicks") / F.col("exposures")).alias("rate")))
    likes = interaction_counts(interactions_of_day, snapshot, channels, codes.LIKE, "content_id")
    comments = interaction_counts(interactions_of_day, snapshot, channels, codes.COMMENT, "source_id")
    return (click_rows
            .unionByName(interaction_rate(likes, clicks, day, "like"))
            .unionByName(interaction_rate(comments, clicks, day, "comment")))


def algorithm_id(ext_info) -> F.Column:
    """The recommending algorithm of an action: JSON ``algorithm_id`` as text, else ``'-1'``."""
    return json_field(ext_info, "algorithm_id", "-1")


def click_rate_by_algorithm(enriched: DataFrame, click: str = codes.CLICK,
                            exposure: str = codes.RATE_EXPOSURE) -> DataFrame:
    """Click rate per (gender, age band, algorithm) cell."""
    events = _cells(enriched.where(F.col("action").isin(click, exposure)))
    return (events.groupBy("gender", "age_band", algorithm_id("ext_info").alias("algorithm_id"))
            .agg(F.count_if(F.col("action") == click).alias("clicks"),
                 F.count_if(F.col("action") == exposure).alias("exposures"))
            .where((F.col("clicks") > 0) & (F.col("exposures") > 0))
            .withColumn("rate", F.col("clicks") / F.col("exposures")))


def daily_channel_rates(enriched_by_day: DataFrame, item_tags: DataFrame,
                        click: str = codes.CLICK, exposure: str = codes.RATE_EXPOSURE) -> DataFrame:
    """Click rate per (day, channel) with the change from the channel's previous day.

    ``enriched_by_day`` carries a ``day`` column.  An item's channels on day d
    are its channel tags dated up to d, joined on item with a day bound.
    """
    tags = (item_tags.where(F.col("tag_level") == codes.TAG_LEVEL_CHANNEL)
            .select(F.trim("item_id").try_cast("long").alias("item_id"), F.col("tag_id").alias("channel_id"),
                    F.col("day").alias("tag_day"))
            .groupBy("item_id", "channel_id").agg(F.min("tag_day").alias("first_day")))
    events = enriched_by_day.where(F.col("action").isin(click, exposure)).select("day", "item_id", "action")
    counted = (events.join(tags, "item_id", "inner").where(F.col("first_day") <= F.col("day"))
               .groupBy("day", "channel_id")
               .agg(F.count_if(F.col("action") == click).alias("clicks"),
                    F.count_if(F.col("action") == exposure).alias("exposures"))
               .where((F.col("clicks") > 0) & (F.col("exposures") > 0))
               .withColumn("rate", F.col("clicks") / F.col("exposures")))
    return counted


def with_previous_day_change(rates: DataFrame, first_day: int) -> DataFrame:
    """Add ``change``: rate minus the same channel's rate on the calendar day before.

    Null on ``first_day`` and where the channel has no row the day before.
    """
    prev_day = F.date_format(F.date_sub(F.to_date(F.col("day").cast("string"), "yyyyMMdd"), 1),
                             "yyyyMMdd").cast("long")
    prev = rates.select("channel_id", F.col("day").alias("prev_day"), F.col("rate").alias("prev_rate"))
    out = rates.withColumn("prev_day", prev_day).join(prev, ["channel_id", "prev_day"], "left")
    return out.select("day", "channel_id", "clicks", "exposures", "rate",
                      F.when(F.col("day") == int(first_day), F.lit(None).cast("double"))
                      .otherwise(F.col("rate") - F.col("prev_rate")).alias("change"))


def segment_rates_days(enriched_days: DataFrame, interactions: DataFrame, users: DataFrame,
                       item_tags: DataFrame, run_days, click: str = codes.CLICK,
                       exposure: str = codes.RATE_EXPOSURE) -> DataFrame:
    """Click, like and comment rates per (day, age band, gender, channel) for several days in one plan.

    An item counts in a channel on day d when the channel tag is dated on or
    before d; interactions take demographics from the snapshot of d's month.
    """

    run_days = sorted({int(d) for d in run_days})
    tags = item_tags.where(F.col("tag_level") == codes.TAG_LEVEL_CHANNEL)

    def pairs(key: F.Column, name: str) -> DataFrame:
        return (tags.where(key.isNotNull()).groupBy(key.alias(name), F.col("tag_id").alias("channel_id"))
                .agg(F.min("day").alias("first_day")))

    item_pairs = pairs(F.trim("item_id").try_cast("long"), "item_id")
    keys = ["day", "age_band", "gender", "channel_id"]
    ev = _cells(enriched_days.where(F.col("action").isin(click, exposure))
                .select("day", "item_id", "action", "gender", "age_band"))
    cells = (ev.join(item_pairs, "item_id", "inner").where(F.col("first_day") <= F.col("day"))
             .groupBy(*keys).agg(F.count_if(F.col("action") == click).alias("clicks"),
                                 F.count_if(F.col("action") == exposure).alias("exposures")))
    months = {d: _days.month_of_snapshot(d) for d in run_days}
    month_of_day = F.expr("map(" + ", ".join(f"{d}, {m}" for d, m in months.items()) + ")")
    inter = (interactions.where(_days.in_hours_of_days("hour_key", run_days))
             .withColumn("day", F.floor(F.col("hour_key") / 100).cast("long"))
             .withColumn("month_key", F.element_at(month_of_day, F.col("day"))))
    people = (users.where(F.col("month_key").isin(sorted(set(months.values()))) & (F.col("recent_login_count") > 0))
              .distinct().select("month_key", "user_id", "gender", "age"))
    acts = _cells(inter.join(people, ["month_key", "user_id"], "inner").withColumn("age_band", age_band("age")))

    def counted(kind: int, name: str) -> DataFrame:
        p = pairs(F.col(name), "item_ref")
        return (acts.where(F.col("type") == kind).join(p, "item_ref", "inner")
                .where(F.col("first_day") <= F.col("day")).groupBy(*keys).agg(F.count(F.lit(1)).alias("numerator")))

    click_rows = cells.where((F.col("clicks") > 0) & (F.col("exposures") > 0)).select(
        "day", F.lit("click").alias("kind"), "age_band", "gender", "channel_id", F.col("clicks").alias("numerator"),
        F.col("exposures").alias("denominator"), (F.col("clicks") / F.col("exposures")).alias("rate"))
    den = cells.select(*keys, F.col("clicks").alias("denominator"))
    out = click_rows
    for kind, name, label in ((codes.LIKE, "content_id", "like"), (codes.COMMENT, "source_id", "comment")):
        part = (counted(kind, name).join(den, keys, "inner")
                .where((F.col("numerator") > 0) & (F.col("denominator") > 0))
                .select("day", F.lit(label).alias("kind"), "age_band", "gender", "channel_id", "numerator",
                        "denominator", (F.col("numerator") / F.col("denominator")).alias("rate")))
        out = out.unionByName(part)
    return out


WEIGHT_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5)


def click_rate_by_interest(enriched: DataFrame, channels: DataFrame, profiles: DataFrame,
                           click: str = codes.CLICK, exposure: str = codes.RATE_EXPOSURE) -> DataFrame:
    """Click rate by the weight that a reader's profile gives the article's channel.

    ``profiles`` has one row per user with ``entries`` (id, weight).  Band -1 holds
    readers without a profile, 0 a weight of zero or less, 1 to 6 the weights
    between WEIGHT_EDGES, closed on the left.  Actions are counted per reader and
    channel before profiles join, so that a very active reader brings at most one row per channel.
    """
    items = channel_pairs(channels, "item_id")
    pairs = (enriched.where(F.col("action").isin(click, exposure)).join(items, "item_id").groupBy("user_id", "channel_id")
             .agg(F.count_if(F.col("action") == click).alias("clicks"), F.count_if(F.col("action") == exposure).alias("exposures")))
    weight = F.coalesce(last_weight(F.col("entries"), F.col("channel_id")), F.lit(0.0))
    known = pairs.join(profiles.select("user_id", "entries"), "user_id", "left").select(
        "clicks", "exposures", F.when(F.col("entries").isNotNull(), weight).alias("weight"))
    band = F.when(F.col("weight").isNull(), -1).when(F.col("weight") <= 0, 0).otherwise(
        sum(((F.col("weight") >= edge).cast("int") for edge in WEIGHT_EDGES), F.lit(1)))
    counts = known.groupBy(band.alias("band")).agg(F.sum("clicks").alias("clicks"), F.sum("exposures").alias("exposures"))
    bands = enriched.sparkSession.range(-1, len(WEIGHT_EDGES) + 2).select(F.col("id").cast("int").alias("band"))
    none = F.lit(0).cast("long")
    out = bands.join(counts, "band", "left").select("band", F.coalesce("clicks", none).alias("clicks"), F.coalesce("exposures", none).alias("exposures"))
    return out.withColumn("rate", F.try_divide("clicks", "exposures"))
