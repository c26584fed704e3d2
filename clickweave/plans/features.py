"""Feature jobs: vocabularies, the per-sample feature frame, layouts and vectors.

``feature_rows`` gathers every column the layouts read for one day's
labelled samples: item snapshot and tags, activity, city, segment and
algorithm rates, per-item and per-user aggregates, profile entries and item
topics.  Item-keyed lookups are combined into one item dimension so the
samples shuffle by item once; per-user lookups follow on the user key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import codes
from clickweave import days as _days
from clickweave.functions import profiles as pf
from clickweave.functions.columns import hour_of_key, is_weekend, json_integer, literal_map, weekday
from clickweave.operators import daily, encoding, joins, profiles, rates, vocabulary
from clickweave.operators.actions import ENRICHED_COLUMNS
from clickweave.operators.encoding import Layout, dense, lookup_one_hot, one_hot, scalar, sparse
from clickweave.operators.samples import label_samples
from clickweave.plans.samples import action_context, sample_table
from clickweave.session import materialize
from clickweave.sources import tables

VOCAB_DAY = 20240317
TOPICS = 334


def vocab(spark: SparkSession, root: str, day: int = VOCAB_DAY, level: int = codes.CATALOG_SUBCHANNEL) -> DataFrame:
    """Dense positions of one catalog snapshot and level."""
    return vocabulary.build_vocabulary(tables.load(spark, root, "channel_catalog"), day, level)


def build_vocabulary(spark: SparkSession, root: str, day: int = VOCAB_DAY,
                     level: int = codes.CATALOG_SUBCHANNEL) -> DataFrame:
    """Number the ids of a catalog snapshot densely from 0; the count is the block width."""
    return vocab(spark, root, day, level)


def vocabulary_diff(spark: SparkSession, root: str, old_day: int = 20240314, new_day: int = VOCAB_DAY,
                    level: int = codes.CATALOG_SUBCHANNEL) -> DataFrame:
    """Ids added, removed or re-indexed between two catalog snapshots."""
    return vocabulary.vocabulary_diff(vocab(spark, root, old_day, level), vocab(spark, root, new_day, level))


def vocab_maps(spark: SparkSession, root: str, day: int = VOCAB_DAY) -> tuple[dict[int, int], dict[int, int]]:
    """Channel and sub-channel vocabularies of one snapshot as id → position maps."""
    return (vocabulary.vocabulary_map(vocab(spark, root, day, codes.CATALOG_CHANNEL)),
            vocabulary.vocabulary_map(vocab(spark, root, day, codes.CATALOG_SUBCHANNEL)))


def algorithm_map(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, stored: str | None = None) -> dict[int, int]:
    """Positions of the recommending algorithms as an id → position map.

    They come from the vocabulary ``stored`` by ``publish_algorithms``, which
    vectors of several days need in order to agree, or else from the day's own log.
    """
    if stored:
        return vocabulary.vocabulary_map(spark.read.parquet(stored), "algorithm_id")
    ids = vocabulary.algorithm_ids(tables.scan_day_hours(tables.load(spark, root, "raw_actions"), day))
    return vocabulary.vocabulary_map(vocabulary.algorithm_positions(ids), "algorithm_id")


def publish_algorithms(spark: SparkSession, root: str, folder: str, day: int = codes.DEFAULT_DAY, previous: str | None = None) -> DataFrame:
    """Store the algorithm vocabulary of a day; those in the ``previous`` one keep their positions, new ones follow."""
    ids = vocabulary.algorithm_ids(tables.scan_day_hours(tables.load(spark, root, "raw_actions"), day))
    known = spark.read.parquet(previous) if previous else None
    vocabulary.algorithm_positions(ids, known).write.parquet(folder)
    return spark.read.parquet(folder)


def algorithm_block(algorithms: dict[int, int], size: int = 0) -> encoding.Block:
    """One position per known algorithm, and spare ones up to ``size``."""
    names = [f"algorithm_{i}" for i in sorted(algorithms, key=algorithms.get)]
    names += [f"algorithm_spare_{i}" for i in range(len(names), size)]
    return one_hot("algorithm", F.try_element_at(literal_map(algorithms), F.col("algorithm_num")), len(names), names)


def profile_multi_hot(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, vocab_day: int = VOCAB_DAY,
                      on_unknown: str = "skip") -> DataFrame:
    """Each user's channel weights at their vocabulary positions, as a sparse (index, value) block."""
    chan, _ = vocab_maps(spark, root, vocab_day)
    latest = profiles.latest_profile(tables.load(spark, root, "profiles"), day)
    rows = pf.with_entries(latest.select("user_id", "profile"), {"e": "channel_model"})
    return rows.select("user_id", profiles.multi_hot(F.col("e"), chan, on_unknown).alias("entries"))


def fit_one_hot(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Most-frequent-first category index of hour, age band and algorithm id."""
    return encoding.fit_one_hot(action_context(spark, root, day), ["hour", "age_band", "algorithm_id"])


# The 36 scalars of the channel-vocabulary layout, in vector order.
DYNAMIC_SCALARS = (
    "hour", "is_weekend", "active_level", "gender", "age", "city_level", "user_read_time",
    "user_read_complete", "title_length", "cover_pics", "quality_score", "account_score",
    "item_read_complete", "item_read_time", "comments", "likes", "shares", "channel_click_rate",
    "channel_comment_rate", "channel_like_rate", "click_rate", "click_rate_g1", "click_rate_g2",
    *[f"click_rate_{b}" for b in codes.AGE_BAND_LABELS], *tables.ACCOUNT_SCORES)
WEEKDAY_NAMES = ("weekday_sun", "weekday_mon", "weekday_tue", "weekday_wed", "weekday_thu", "weekday_fri",
                 "weekday_sat")


def dynamic_layout(chan: dict[int, int], sub: dict[int, int]) -> Layout:
    """Weekday 7, 36 scalars, user channels, user sub-channels, item channel, item sub-channel."""
    n1 = [k for k, _ in sorted(chan.items(), key=lambda kv: kv[1])]
    n2 = [k for k, _ in sorted(sub.items(), key=lambda kv: kv[1])]
    return Layout([
        one_hot("weekday", "weekday", 7, WEEKDAY_NAMES),
        *[scalar(c) for c in DYNAMIC_SCALARS],
        sparse("user_channel", "user_channels", len(n1), [f"user_channel_{i}" for i in n1]),
        sparse("user_subchannel", "user_subchannels", len(n2), [f"user_subchannel_{i}" for i in n2]),
        sparse("item_channel", "item_channel_hot", len(n1), [f"item_channel_{i}" for i in n1]),
        sparse("item_subchannel", "item_subchannel_hot", len(n2), [f"item_subchannel_{i}" for i in n2]),
    ])


# Scalars of the one-hot layout (after the encoded blocks).
ONE_HOT_SCALARS = ("active_level", "quality_score", "account_score", "read_time", "read_complete",
                   "channel_click_rate", "channel_like_rate", "channel_comment_rate", "algorithm_rate",
                   *tables.ACCOUNT_SCORES)


def one_hot_layout(chan: dict[int, int], sub: dict[int, int], algorithms: dict[int, int]) -> Layout:
    """Hour 24, age 60, title 65, cover 3, channel, algorithm, weekday 7, ellipsis 2,
    15 scalars, user channels, user sub-channels, 334 item topics."""
    n1 = [k for k, _ in sorted(chan.items(), key=lambda kv: kv[1])]
    n2 = [k for k, _ in sorted(sub.items(), key=lambda kv: kv[1])]
    return Layout([
        one_hot("hour", "hour", 24), one_hot("age", "age", 60), one_hot("title_length", "title_length", 65),
        lookup_one_hot("cover_pics", F.col("cover_pics").cast("int"), {0: 0, 1: 1, 3: 2}),
        sparse("item_channel", "item_channel_hot", len(n1), [f"item_channel_{i}" for i in n1]),
        algorithm_block(algorithms), one_hot("weekday", "weekday", 7, WEEKDAY_NAMES),
        one_hot("title_ellipsis", "title_ellipsis", 2),
        *[scalar(c) for c in ONE_HOT_SCALARS],
        sparse("user_channel", "user_channels", len(n1), [f"user_channel_{i}" for i in n1]),
        sparse("user_subchannel", "user_subchannels", len(n2), [f"user_subchannel_{i}" for i in n2]),
        dense("topic", "topics", TOPICS),
    ])


# The 17 unencoded scalars of the raw layout.
RAW_SCALARS = ("hour", "age", "title_length", "cover_pics", "channel_id", "title_ellipsis", "active_level",
               "quality_score", "account_score", "read_complete", "channel_click_rate", *tables.ACCOUNT_SCORES)


def raw_layout(chan: dict[int, int], sub: dict[int, int]) -> Layout:
    """17 scalars, user channels, user sub-channels, 334 item topics."""
    n1 = [k for k, _ in sorted(chan.items(), key=lambda kv: kv[1])]
    n2 = [k for k, _ in sorted(sub.items(), key=lambda kv: kv[1])]
    return Layout([*[scalar(c) for c in RAW_SCALARS],
                   sparse("user_channel", "user_channels", len(n1), [f"user_channel_{i}" for i in n1]),
                   sparse("user_subchannel", "user_subchannels", len(n2), [f"user_subchannel_{i}" for i in n2]),
                   dense("topic", "topics", TOPICS)])


SCALED_FIRST = ("login_freq", "active_level", "click_prefer", "stay_time")
SCALED_LAST = ("account_score", "attract_point", "read_time", "read_complete", "title_emotion", "title_attract",
               "channel_click_rate", "channel_like_rate", "channel_comment_rate", "algorithm_rate", "is_weekend")


SCALED_CHANNELS, SCALED_ALGORITHMS = 60, 200  # positions kept for these, so that new ones don't move what follows


def scaled_layout(chan: dict[int, int], algorithms: dict[int, int]) -> Layout:
    """Hour 24, gender 3, scaled age, city 6, algorithm (200 or more), channel (60 or more), 4 scalars, scaled title,
    cover 3, scaled quality, 11 scalars."""
    n1 = [str(k) for k, _ in sorted(chan.items(), key=lambda kv: kv[1])]
    n1 += [f"spare_{i}" for i in range(len(n1), SCALED_CHANNELS)]
    return Layout([
        one_hot("hour", "hour", 24), one_hot("gender", "gender", 3), scalar("age_scaled"),
        one_hot("city_level", "city_level", 6), algorithm_block(algorithms, SCALED_ALGORITHMS),
        sparse("item_channel", "item_channel_hot", len(n1), [f"item_channel_{i}" for i in n1]),
        *[scalar(c) for c in SCALED_FIRST], scalar("title_scaled"),
        lookup_one_hot("cover_pics", F.col("cover_pics").cast("int"), {0: 0, 1: 1, 3: 2}),
        scalar("quality_scaled"), *[scalar(c) for c in SCALED_LAST]])


def feature_names(spark: SparkSession, root: str, day: int = VOCAB_DAY) -> DataFrame:
    """Position → name table of the channel-vocabulary layout."""
    chan, sub = vocab_maps(spark, root, day)
    return encoding.feature_names(spark, dynamic_layout(chan, sub))


def _hot(ids_col: str, vocab: dict[int, int]) -> F.Column:
    lookup = literal_map(vocab)
    pos = F.transform(F.coalesce(F.col(ids_col), F.array().cast("array<bigint>")),
                      lambda i: F.try_element_at(lookup, i.cast("int")))
    return F.array_sort(F.transform(F.array_distinct(F.filter(pos, lambda p: p.isNotNull())),
                                    lambda p: F.struct(p.cast("int").alias("index"), F.lit(1.0).alias("value"))))


def item_dimension(spark: SparkSession, root: str, e: DataFrame, run_days: list[int]) -> DataFrame:
    """What samples look up by (day, item), one stored row each.

    The snapshot of the day or up to 3 days before, tags dated up to the day, the
    day's activity around the item in ``e`` and the latest topics of the 8-day look-back.
    """
    last = max(run_days)
    is_click = F.col("action") == codes.CLICK
    is_exp = F.col("action") == codes.RATE_EXPOSURE
    item_features = tables.load(spark, root, "item_features")
    feat_rows = item_features.where(F.col("day") <= last).withColumnRenamed("day", "fday")
    fanned = daily.fan_out(feat_rows, "fday", run_days, 0, 3)
    best = F.max_by(F.struct(*[c for c in feat_rows.columns if c != "item_id"]),
                    F.struct("fday", F.coalesce("quality_score", F.lit(-1.0)), "content_id"))
    snap = fanned.groupBy("day", "item_id").agg(best.alias("r")).select("day", "item_id", "r.*")
    tag_lists = daily.tag_first_days(tables.load(spark, root, "item_tags").where(F.col("day") <= last),
                                     (codes.TAG_LEVEL_CHANNEL, codes.TAG_LEVEL_SUBCHANNEL))

    def rate(cond):
        return F.try_divide(F.count_if(is_click & cond).cast("double"), F.count_if(is_exp & cond).cast("double"))

    item_rates = e.where(F.col("action").isin(codes.CLICK, codes.RATE_EXPOSURE)).groupBy("day", "item_id").agg(
        rate(F.lit(True)).alias("click_rate"), rate(F.col("gender") == 1).alias("click_rate_g1"),
        rate(F.col("gender") == 2).alias("click_rate_g2"),
        *[rate(F.col("age_band") == b).alias(f"click_rate_{b}") for b in codes.AGE_BAND_LABELS])
    shares = (e.where(F.col("action") == codes.SHARE).groupBy("day", "item_id")
              .agg(F.count(F.lit(1)).alias("shares")))
    inter = (tables.load(spark, root, "interactions").where(days_in_hours(run_days) & F.col("type").isin(1, 2))
             .withColumn("day", F.floor(F.col("hour_key") / 100).cast("long")))
    content = item_features.select("item_id", "content_id", F.col("source_id").cast("string").alias("source_key"))
    likes = (inter.where(F.col("type") == codes.LIKE).select("day", F.col("item_ref").alias("content_id"))
             .join(content.select("item_id", "content_id").distinct(), "content_id")
             .groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("likes")))
    comments = (inter.where(F.col("type") == codes.COMMENT).select("day", F.col("item_ref").alias("source_key"))
                .join(content.select("item_id", "source_key").distinct(), "source_key")
                .groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("comments")))
    topic_rows = (tables.load(spark, root, "item_topics").where(F.col("topics").isNotNull() & (F.col("day") <= last))
                  .withColumnRenamed("day", "fday"))
    topic_fan = daily.fan_out(topic_rows, "fday", run_days, 0, 7)
    newest = topic_fan.groupBy("day", "item_id").agg(F.max("fday").alias("fday"))
    topics = (topic_fan.join(newest, ["day", "item_id", "fday"], "left_semi")
              .groupBy("day", "item_id").agg(F.max("topics").alias("topics")))
    dk = ["day", "item_id"]
    item_dim = (snap.join(tag_lists, "item_id", "left").join(item_rates, dk, "left").join(shares, dk, "left")
                .join(likes, dk, "left").join(comments, dk, "left").join(topics, dk, "left")
                .select("day", "item_id", "content_id", "title_length", "cover_pics", "quality_score", "account_score",
                        "title_ellipsis", F.col("completion").alias("item_read_complete"),
                        F.col("stay_time").cast("double").alias("item_read_time"), *tables.ACCOUNT_SCORES,
                        daily.tags_as_of(F.col("tag_list"), codes.TAG_LEVEL_CHANNEL, F.col("day")).alias("item_channels"),
                        daily.tags_as_of(F.col("tag_list"), codes.TAG_LEVEL_SUBCHANNEL, F.col("day"))
                        .alias("item_subchannels"),
                        "click_rate", "click_rate_g1", "click_rate_g2",
                        *[f"click_rate_{b}" for b in codes.AGE_BAND_LABELS],
                        F.coalesce("shares", F.lit(0)).alias("shares"), F.coalesce("likes", F.lit(0)).alias("likes"),
                        F.coalesce("comments", F.lit(0)).alias("comments"), "topics"))
    return materialize(item_dim, "item-dimension")


def profile_blocks(spark: SparkSession, root: str, run_days: list[int], maps: tuple[dict, dict]) -> DataFrame:
    """Channel and sub-channel blocks of each reader's latest profile, by (day, user)."""
    latest = daily.profiles_in_force(tables.load(spark, root, "profiles"), run_days)
    prof = pf.with_entries(latest, {"ce": "channel_model", "se": "channel_model_beta"})
    blocks = prof.select("run_days", "user_id", profiles.multi_hot(F.col("ce"), maps[0]).alias("user_channels"),
                         profiles.multi_hot(F.col("se"), maps[1]).alias("user_subchannels"))
    return blocks.select(F.explode("run_days").alias("day"), "user_id", F.lit(True).alias("has_profile"), "user_channels", "user_subchannels")


def feature_rows(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                 vocab_day: int = VOCAB_DAY, maps: tuple[dict, dict] | None = None) -> DataFrame:
    """Every column the feature layouts read, one row per labelled sample of one day."""
    return feature_rows_days(spark, root, [day], vocab_day, maps)


def feature_rows_days(spark: SparkSession, root: str, run_days, vocab_day: int = VOCAB_DAY,
                      maps: tuple[dict, dict] | None = None) -> DataFrame:
    """Every column the feature layouts read, one row per labelled sample, for several days in one plan.

    Every lookup is keyed by (day, key): the log is scanned once for all
    days and each join shuffles once.  The enriched log feeds six branches
    (labels, cell rates, algorithm rates, item rates, shares, reading
    habits), so it is materialised once.
    """

    run_days = sorted({int(d) for d in run_days})
    last = run_days[-1]
    is_click = F.col("action") == codes.CLICK
    is_exp = F.col("action") == codes.RATE_EXPOSURE
    chan, sub = maps or vocab_maps(spark, root, vocab_day)
    e = materialize(daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"),
                                      run_days, codes.INGEST_CODES, ENRICHED_COLUMNS))
    base = label_samples(e, by=("day",)).select(
        "day", "user_id", "item_id", "hour_key", "label", "action", "gender", "age", "age_band", "city_id",
        hour_of_key("hour_key").alias("hour"), weekday(F.col("day")).alias("weekday"),
        is_weekend(F.col("day")).alias("is_weekend"), rates.algorithm_id("ext_info").alias("algorithm_id"),
        json_integer("ext_info", "algorithm_id").alias("algorithm_num"))

    dk = ["day", "item_id"]
    item_dim = item_dimension(spark, root, e, run_days)
    rows = base.join(item_dim, dk, "inner")
    rows = rows.withColumn("channel_id", F.try_element_at(F.col("item_channels"), F.lit(1))) \
        .withColumn("read_complete", F.coalesce("item_read_complete", F.lit(0.0))) \
        .withColumn("read_time", F.coalesce("item_read_time", F.lit(0.0)))

    # Cell rates of the day: segment rates by the item's first channel, algorithm rate by (gender, band, algorithm).
    seg = rates.segment_rates_days(e, tables.load(spark, root, "interactions"), tables.load(spark, root, "users"),
                                   tables.load(spark, root, "item_tags").where(F.col("day") <= last), run_days)
    wide = (seg.groupBy("day", "age_band", "gender", "channel_id")
            .agg(*[F.max(F.when(F.col("kind") == k, F.col("rate"))).alias(f"channel_{k}_rate")
                   for k in ("click", "like", "comment")]))
    algo = (e.where(F.col("gender").isin(*codes.RATE_GENDERS) & F.col("age_band").isin(*codes.RATE_AGE_BANDS)
                    & F.col("action").isin(codes.CLICK, codes.RATE_EXPOSURE))
            .groupBy("day", "gender", "age_band", rates.algorithm_id("ext_info").alias("algorithm_id"))
            .agg(F.count_if(is_click).alias("c"), F.count_if(is_exp).alias("x"))
            .where((F.col("c") > 0) & (F.col("x") > 0))
            .select("day", "gender", "age_band", "algorithm_id", (F.col("c") / F.col("x")).alias("algorithm_rate")))
    rows = (rows.join(wide, ["day", "age_band", "gender", "channel_id"], "left")
            .join(algo, ["day", "gender", "age_band", "algorithm_id"], "left"))

    # User dimension keyed by (day, user): activity, reading habits of the day, latest profile blocks; city level.
    uk = ["day", "user_id"]
    act = (tables.load(spark, root, "user_activity").where(F.col("day").isin(run_days))
           .groupBy(*uk).agg(F.max("active_level").alias("active_level")))
    habits = (rows.where(F.col("label") == 1).groupBy(*uk)
              .agg(F.avg("read_time").alias("user_read_time"), F.avg("read_complete").alias("user_read_complete")))
    prof = profile_blocks(spark, root, run_days, (chan, sub))
    levels = tables.load(spark, root, "cities").select("city_id", "city_level").dropDuplicates(["city_id"])
    rows = (rows.join(act, uk, "left").join(habits, uk, "left").join(prof, uk, "left")
            .join(levels, "city_id", "left"))
    return rows.select(
        "*", _hot("item_channels", chan).alias("item_channel_hot"),
        _hot("item_subchannels", sub).alias("item_subchannel_hot"),
        (F.col("age") / 50.0).alias("age_scaled"), (F.col("title_length") / 20.0).alias("title_scaled"),
        (F.col("quality_score") / 17.0).alias("quality_scaled"),
        *[F.lit(0.0).alias(c) for c in ("login_freq", "click_prefer", "stay_time", "attract_point", "title_emotion",
                                         "title_attract")])


def days_in_hours(run_days) -> F.Column:
    """Hour keys that fall in the 24 hours of one of the run days."""
    return _days.in_hours_of_days("hour_key", run_days)


# Columns a sample must have to be encoded (nulls elsewhere store zeros).
REQUIRED = ("hour", "gender", "age", "title_length", "cover_pics", "quality_score", "account_score",
            "title_ellipsis", "channel_id", *tables.ACCOUNT_SCORES)
# A complete sample also has activity, city, rates, a profile of its reader and topics of its item.
COMPLETE = (*REQUIRED, "active_level", "city_level", "channel_click_rate", "channel_like_rate", "channel_comment_rate",
            "algorithm_num", "algorithm_rate", "has_profile", "topics")


def assemble_features(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                      vocab_day: int = VOCAB_DAY) -> DataFrame:
    """One sparse vector per sample in the channel-vocabulary layout, keeping item, user and label."""
    chan, sub = vocab_maps(spark, root, vocab_day)
    layout = dynamic_layout(chan, sub)
    return encoding.assemble_features(feature_rows(spark, root, day, vocab_day, (chan, sub)), layout)


# Learned layout: seven indexed blocks, the weekday block before the last, then 19 scalars.
LEARNED_CATEGORICAL = ("hour", "age", "title_length", "cover_pics", "channel_id", "algorithm_id")
LEARNED_LAST = "title_ellipsis"
LEARNED_SCALARS = ("active_level", "quality_score", "account_score", "read_time", "read_complete",
                   "channel_click_rate", "channel_like_rate", "channel_comment_rate", "algorithm_rate",
                   "doc_score", "user_model_score", "tag_score", "hq_tag_score", *tables.ACCOUNT_SCORES)


def learned_layout(rows: DataFrame) -> Layout:
    """One-hot blocks learned from the rows, most frequent category first and without the last, then the scalars.

    Categories are bounded vocabularies (hours, ages, title lengths, channels,
    algorithms), so their slots are read to the driver.
    """
    learned = {c: {} for c in (*LEARNED_CATEGORICAL, LEARNED_LAST)}
    for r in encoding.fit_one_hot(rows, list(learned)).where("slot is not null").collect():
        learned[r["column"]][int(r["value"])] = r["slot"]

    def block(column: str) -> encoding.Block:
        slots = learned[column]
        return lookup_one_hot(column, column, slots, [f"{column}_{v}" for v in sorted(slots, key=slots.get)])

    return Layout([*map(block, LEARNED_CATEGORICAL), one_hot("weekday", "weekday", 7, WEEKDAY_NAMES), block(LEARNED_LAST),
                   *map(scalar, LEARNED_SCALARS)])


def learned_features(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Samples encoded with learned most-frequent-first one-hot blocks, keeping item, user and label.

    The slots are fitted on the day's labelled sample table; the last category
    of each block is all zeros.
    """
    rows = materialize(sample_table(spark, root, day).select(
        "user_id", "item_id", "label", *LEARNED_CATEGORICAL, LEARNED_LAST, *LEARNED_SCALARS,
        weekday(int(day)).alias("weekday")))
    return encoding.assemble_features(rows, learned_layout(rows))


def layout_samples(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, vocab_day: int = VOCAB_DAY) -> tuple[DataFrame, dict[str, Layout]]:
    """The day's sample table encoded in two layouts at once, for readers with a profile.

    Returns ``user_id, item_id, hour, label`` with one vector column per layout,
    and the layouts: ``scaled`` and ``vocabulary``.
    """
    maps = vocab_maps(spark, root, vocab_day)
    layouts = {"scaled": scaled_layout(maps[0], algorithm_map(spark, root, day)), "vocabulary": dynamic_layout(*maps)}
    e = materialize(daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"),
                                      [day], codes.INGEST_CODES, ENRICHED_COLUMNS), "enriched")
    samples = materialize(sample_table(spark, root, day, e.drop("day")), "samples")
    items = item_dimension(spark, root, e, [day]).select(
        "item_id", "item_read_complete", "item_read_time", "comments", "likes", "shares", "click_rate", "click_rate_g1", "click_rate_g2",
        *[f"click_rate_{b}" for b in codes.AGE_BAND_LABELS], _hot("item_channels", maps[0]).alias("item_channel_hot"),
        _hot("item_subchannels", maps[1]).alias("item_subchannel_hot"))
    habits = samples.where("label = 1").groupBy("user_id").agg(F.avg("read_time").alias("user_read_time"), F.avg("read_complete").alias("user_read_complete"))
    readers = materialize(profile_blocks(spark, root, [day], maps).drop("day").join(habits, "user_id", "left"), "readers")
    rows = samples.join(items, "item_id", "left").join(readers, "user_id").select(
        "*", weekday(F.col("day")).alias("weekday"), F.col("algorithm_id").alias("algorithm_num"),
        (F.col("age") / 50.0).alias("age_scaled"), (F.col("title_length") / 20.0).alias("title_scaled"), (F.col("quality_score") / 17.0).alias("quality_scaled"))
    keep = ["user_id", "item_id", "hour", "label"]
    entries = rows.select(*keep, *[encoding.assembled_entries(x).alias(name) for name, x in layouts.items()])
    return entries.select(*keep, *[encoding.to_vector(F.col(name), x.width).alias(name) for name, x in layouts.items()]), layouts
