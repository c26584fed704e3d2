"""Joins of labelled samples to dimension and fact tables.

Joins are equi-joins without hints: Spark broadcasts a side whose size is small
enough, and splits the partitions of a hot user or article otherwise.  It can
do so only if neither side was aggregated on the join key just before, so
such a side is stored first; it has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave import days
from clickweave.operators.rates import item_channels
from clickweave.session import materialize

SCORE_COLUMNS = ("doc_score", "user_model_score", "hot_score", "tag_score", "hq_tag_score")


def join_dimensions(samples: DataFrame, activity: DataFrame, item_tags: DataFrame,
                    cities: DataFrame, day: int) -> DataFrame:
    """Inner lookups of activity level (day D), item channel (tags up to D) and city level.

    Unmatched samples drop; several matches give one row per combination.
    """
    act = activity.where(F.col("day") == int(day)).distinct().select("user_id", "active_level")
    chans = item_channels(item_tags, day).select("item_id", "channel_id").distinct()
    levels = cities.select("city_id", "city_level").distinct()
    return (samples.join(act, "user_id", "inner")
            .join(chans, "item_id", "inner")
            .join(levels, "city_id", "inner")
            .select("user_id", "item_id", "hour_key", "label", "gender", "age_band", "active_level",
                    "channel_id", "city_level"))


def join_segment_rates(samples: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach click, like and comment rates of each sample's (age band, gender, channel) cell.

    The three kinds are pivoted into one wide row per cell first, so the
    samples meet a single lookup; it is small (one row per cell), and
    adaptive execution broadcasts it from its measured size.  A row lacking
    any rate drops.
    """
    keys = ["age_band", "gender", "channel_id"]
    wide = (rates.groupBy(*keys)
            .agg(*[F.max(F.when(F.col("kind") == k, F.col("rate"))).alias(f"channel_{k}_rate")
                   for k in ("click", "like", "comment")])
            .where(F.col("channel_click_rate").isNotNull() & F.col("channel_like_rate").isNotNull()
                   & F.col("channel_comment_rate").isNotNull()))
    return samples.join(wide, keys, "inner")


def item_content_ids(item_features: DataFrame, day: int) -> DataFrame:
    """Distinct (item_id, content_id) of item snapshots dated up to ``day``."""
    return (item_features.where(F.col("day") <= int(day)).select("item_id", "content_id")
            .where(F.col("item_id").isNotNull() & F.col("content_id").isNotNull()).distinct())


def latest_ranker_scores(ranker: DataFrame, day: int) -> DataFrame:
    """Per (user, content) pair of a day: each score's largest non-null value in the pair's latest hour.

    One aggregate does it: the maximum of ``struct(hour_key, score)`` picks
    the latest hour first and, as nulls order first, the largest non-null
    score within it.  The network is the smallest non-null one of that hour.
    """
    first, last = days.hour_range(day)
    rows = ranker.where(F.col("hour_key").between(first, last))
    aggs = [F.max(F.struct("hour_key", s))[s].alias(s) for s in SCORE_COLUMNS]
    net = F.min(F.struct((-F.col("hour_key")).alias("h"), F.col("network").isNull().alias("n"),
                         F.col("network").alias("network")))["network"].alias("network")
    return rows.groupBy("user_id", "content_id").agg(net, *aggs)


def join_ranker_scores(samples: DataFrame, item_features: DataFrame, ranker: DataFrame,
                       day: int) -> DataFrame:
    """Inner join of samples to the day's ranker scores by (user, content id)."""
    content = item_content_ids(item_features, day)
    scores = latest_ranker_scores(ranker, day)
    return (samples.join(content, "item_id", "inner")
            .join(scores, ["user_id", "content_id"], "inner"))


def latest_item_topics(topics: DataFrame, day: int, look_back: int = 8) -> DataFrame:
    """Distinct topic rows of each item's latest day within the look-back window."""
    window = days.days_back(day, range(look_back))
    rows = topics.where(days.in_days("day", window) & F.col("topics").isNotNull())
    latest = rows.groupBy("item_id").agg(F.max("day").alias("day"))
    return (rows.join(latest, ["item_id", "day"], "left_semi")
            .select("item_id", F.col("day").alias("topic_day"), "topics").distinct())


def join_item_topics(samples: DataFrame, topics: DataFrame, day: int, look_back: int = 8) -> DataFrame:
    """Inner join of samples to item topic vectors of the look-back window."""
    return samples.join(latest_item_topics(topics, day, look_back), "item_id", "inner")


def item_day_metrics(item_features: DataFrame, day: int) -> DataFrame:
    """Per item of one day: largest non-null completion and stay time (as a double)."""
    return (item_features.where(F.col("day") == int(day)).groupBy("item_id")
            .agg(F.max("completion").alias("read_complete"),
                 F.max(F.col("stay_time").cast("double")).alias("read_time")))


def fill_item_defaults(samples: DataFrame, item_features: DataFrame, day: int) -> DataFrame:
    """Left-join completion and stay time by item, 0.0 where missing."""
    metrics = materialize(item_day_metrics(item_features, day), "item-metrics")
    return (samples.join(metrics, "item_id", "left")
            .withColumn("read_complete", F.coalesce("read_complete", F.lit(0.0)))
            .withColumn("read_time", F.coalesce("read_time", F.lit(0.0))))


def restrict_to_audience(df: DataFrame, audience: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows whose user is in an audience, each row once however the audience repeats."""
    return df.join(audience.select(key), key, "left_semi").select(*df.columns)


def self_join(df: DataFrame, key: str, left_cols: dict[str, str], right_cols: dict[str, str],
              how: str = "inner", left_where=None, right_where=None, distinct: bool = False) -> DataFrame:
    """Join two projections of one table on a key, each optionally filtered and de-duplicated.

    ``left_cols`` and ``right_cols`` map output names to source columns.
    """
    def side(cols: dict[str, str], where) -> DataFrame:
        rows = df.where(where) if where is not None else df
        if distinct:
            rows = rows.distinct()
        return rows.select(key, *[F.col(src).alias(out) for out, src in cols.items()])

    return side(left_cols, left_where).join(side(right_cols, right_where), key, how)
