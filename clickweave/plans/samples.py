"""Sample jobs: labelled samples, their lookups, sampling and the 41-column sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import codes, days
from clickweave.functions.columns import hour_of_key, is_weekend
from clickweave.operators import filters, history, joins, metrics, rates, reports, samples, sampling
from clickweave.plans.ingest import enriched
from clickweave.session import materialize, run_dir
from clickweave.sources import storage, tables


def labelled(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, e: DataFrame | None = None) -> DataFrame:
    """The day's labelled samples.

    Labelling reads the enriched day three times (clicks, exposures, clicked
    pairs), so the enriched day is materialised once unless given.
    """
    return samples.label_samples(e if e is not None else materialize(enriched(spark, root, day)))


def label_samples(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Clicks labelled 1 and valid never-clicked label exposures labelled 0."""
    return labelled(spark, root, day)


def valid_exposure(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """The day's label exposures with ``valid``: whether each one counts."""
    raw = tables.load(spark, root, "raw_actions")
    rows = tables.scan_day_hours(raw, day).where(F.col("action") == codes.LABEL_EXPOSURE)
    return samples.with_valid_exposure(rows).select(
        "hour_key", "user_id", "action", "item_id", "strategy_id", "ext_info", "platform", "ts", "valid")


def unclicked_exposures(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """The day's label exposures whose (user, item) never had a click that day."""
    return samples.unclicked_exposures(enriched(spark, root, day))


def dimensioned(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, e: DataFrame | None = None) -> DataFrame:
    """Labelled samples with activity level, item channel and city level attached."""
    return joins.join_dimensions(labelled(spark, root, day, e), tables.load(spark, root, "user_activity"),
                                 tables.load(spark, root, "item_tags"), tables.load(spark, root, "cities"), day)


def join_dimensions(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Inner lookups of activity level, item channel and city level for labelled samples."""
    return dimensioned(spark, root, day)


def join_segment_rates(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Samples with the click, like and comment rates of their (age band, gender, channel) cell."""
    e = materialize(enriched(spark, root, day))
    cell_rates = rates.segment_rates(e, tables.scan_day_hours(tables.load(spark, root, "interactions"), day),
                                     tables.scan_month_snapshot(tables.load(spark, root, "users"), day),
                                     rates.item_channels(tables.load(spark, root, "item_tags"), day), day)
    out = joins.join_segment_rates(dimensioned(spark, root, day, e), cell_rates)
    return out.select("user_id", "item_id", "hour_key", "label", "channel_id", "channel_click_rate",
                      "channel_like_rate", "channel_comment_rate")


def ranked(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Labelled samples joined to the day's ranker scores."""
    out = joins.join_ranker_scores(labelled(spark, root, day), tables.load(spark, root, "item_features"),
                                   tables.load(spark, root, "ranker_scores"), day)
    return out.select("user_id", "item_id", "hour_key", "label", "content_id", "network",
                      *joins.SCORE_COLUMNS)


def join_ranker_scores(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Samples with the online ranker's five scores by (user, content id)."""
    return ranked(spark, root, day)


def join_item_topics(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Samples with their item's topic vector from the eight-day look-back."""
    out = joins.join_item_topics(labelled(spark, root, day), tables.load(spark, root, "item_topics"), day)
    return out.select("user_id", "item_id", "hour_key", "label", "topic_day", "topics")


def fill_item_defaults(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Samples with item completion ratio and stay time, 0.0 where missing."""
    out = joins.fill_item_defaults(labelled(spark, root, day), tables.load(spark, root, "item_features"), day)
    return out.select("user_id", "item_id", "hour_key", "label", "read_complete", "read_time")


def action_context(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Hour, weekday, weekend flag, age band and algorithm id per labelled sample."""
    return samples.action_context(labelled(spark, root, day), day)


def one_hot_slots(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Each sample's slot in the hour, age, gender, city-level and weekday one-hot blocks."""
    return samples.one_hot_slots(labelled(spark, root, day), tables.load(spark, root, "cities"), day)


def class_balance(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                  by: str | None = None) -> DataFrame:
    """Positives, negatives and their ratio, overall or per ``by`` column."""
    return reports.class_balance(labelled(spark, root, day), by)


def label_histogram(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Samples per (activity-level bin, label), all bins shown."""
    return reports.label_histogram(dimensioned(spark, root, day), "active_level")


def within_user_auc(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Pooled within-user AUC of the ranker's user-model score on labelled samples."""
    scored = ranked(spark, root, day).where(F.col("user_model_score").isNotNull())
    return metrics.within_user_auc(scored, score="user_model_score")


def split_train_test(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                     weights: tuple[float, float] = (0.7, 0.3), seed: int = 7) -> DataFrame:
    """Labelled samples with a repeatable train / test split."""
    return sampling.split_train_test(labelled(spark, root, day), weights=weights, seed=seed)


def sample_fraction(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                    fraction: float = 0.5, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of the labelled samples."""
    return sampling.sample_fraction(labelled(spark, root, day), fraction=fraction, seed=seed)


def sample_to_size(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                   target: int = 10_000, seed: int = 7) -> DataFrame:
    """About ``target`` samples marked 'train', the rest 'test'."""
    return sampling.sample_to_size(labelled(spark, root, day), target=target, seed=seed)


def downsample_negatives(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                         ratio: float = 2.0, seed: int = 7) -> DataFrame:
    """All positives and about ``ratio`` negatives per positive."""
    return sampling.downsample_negatives(labelled(spark, root, day), ratio=ratio, seed=seed)


def sample_ladder(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                  fractions: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8, 1.0), seed: int = 7,
                  folder: str | None = None) -> DataFrame:
    """Independent samples at several fractions, each saved as its own partition folder."""
    folder = folder or run_dir(spark, "sample_ladder")
    ladder = sampling.sample_ladder(labelled(spark, root, day), fractions=fractions, seed=seed)
    ladder.write.mode("overwrite").partitionBy("fraction").parquet(folder)
    stored = storage.read_table(spark, folder)
    return stored.select(*[c for c in stored.columns if c != "fraction"],
                         F.col("fraction").cast("double").alias("fraction"))


# Columns of the labelled sample table, in order; ° marks constant placeholders kept for layout.
SAMPLE_COLUMNS = (
    "day", "hour", "gender", "age", "city_level", "login_freq", "active_level", "click_prefer",
    "stay_time", "title_length", "cover_pics", "quality_score", "account_score", "attract_point",
    "read_time", "read_complete", "title_emotion", "title_attract", "channel_click_rate",
    "channel_like_rate", "channel_comment_rate", "channel_id", "algorithm_rate", "algorithm_id", "label",
    "user_id", "item_id", "is_weekend", "title_ellipsis", "doc_score", "user_model_score", "hot_score",
    "tag_score", "network", "hq_tag_score", *tables.ACCOUNT_SCORES)
PLACEHOLDER_COLUMNS = ("login_freq", "click_prefer", "stay_time", "attract_point", "title_emotion",
                       "title_attract")


def latest_item_rows(item_features: DataFrame, day: int, offsets=(1, 2, 3)) -> DataFrame:
    """One item snapshot per item from the previous days: latest day, then highest quality."""
    rows = tables.scan_day_window(item_features, day, offsets)
    best = F.max_by(F.struct(*[c for c in rows.columns if c != "item_id"]),
                    F.struct("day", F.coalesce("quality_score", F.lit(-1.0)), "content_id"))
    return rows.groupBy("item_id").agg(best.alias("r")).select("item_id", "r.*")


def sample_table(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, e: DataFrame | None = None) -> DataFrame:
    """The 41-column labelled sample table of one day, as a lazy plan.

    Item-keyed lookups (snapshot, channel, completion) are combined into one
    item dimension first, so the sample side is shuffled by item once.  The
    rate and algorithm tables hold one row per cell and adaptive execution
    broadcasts them from their measured size; cities are broadcast after a
    row-count check.  Missing account and ranker scores become 0.0, and a
    row with any negative or missing numeric column is dropped.  ``e`` may give
    the enriched day if it is stored already.
    """
    e = materialize(enriched(spark, root, day)) if e is None else e
    base = samples.label_samples(e)
    ctx = base.select("user_id", "item_id", "hour_key", "label", "gender", "age", "age_band", "city_id",
                      rates.algorithm_id("ext_info").alias("algorithm_id"), hour_of_key("hour_key").alias("hour"),
                      is_weekend(int(day)).alias("is_weekend"))

    algo = rates.click_rate_by_algorithm(e).select("gender", "age_band", "algorithm_id",
                                                   F.col("rate").alias("algorithm_rate"))
    item_features = tables.load(spark, root, "item_features")
    items = latest_item_rows(item_features, day)
    chans = rates.item_channels(tables.load(spark, root, "item_tags"), day).select("item_id", "channel_id").distinct()
    metrics_d = joins.item_day_metrics(item_features, day)
    item_dim = materialize(items.join(chans, "item_id", "inner").join(metrics_d, "item_id", "left").select(
        "item_id", "content_id", "title_length", "cover_pics", "quality_score", "account_score", "title_ellipsis",
        *tables.ACCOUNT_SCORES, "channel_id", F.coalesce("read_complete", F.lit(0.0)).alias("read_complete"),
        F.coalesce("read_time", F.lit(0.0)).alias("read_time")), "item-dimension")
    act = (tables.load(spark, root, "user_activity").where(F.col("day") == int(day))
           .select("user_id", "active_level").distinct())
    levels = tables.load(spark, root, "cities").select("city_id", "city_level").distinct()
    rate_rows = rates.segment_rates(e, tables.scan_day_hours(tables.load(spark, root, "interactions"), day),
                                    tables.scan_month_snapshot(tables.load(spark, root, "users"), day),
                                    rates.item_channels(tables.load(spark, root, "item_tags"), day), day)
    keys = ["age_band", "gender", "channel_id"]
    wide = (rate_rows.groupBy(*keys)
            .agg(*[F.max(F.when(F.col("kind") == k, F.col("rate"))).alias(f"channel_{k}_rate")
                   for k in ("click", "like", "comment")]))
    scores = joins.latest_ranker_scores(tables.load(spark, root, "ranker_scores"), day)

    joined = (ctx.join(algo, ["gender", "age_band", "algorithm_id"], "inner")
              .join(item_dim, "item_id", "inner")
              .join(levels, "city_id", "inner")
              .join(wide, keys, "inner")
              .join(act, "user_id", "inner")
              .join(scores, ["user_id", "content_id"], "inner"))
    filled = filters.fill_defaults(joined, {c: 0.0 for c in ("account_score", *joins.SCORE_COLUMNS)})
    out = filled.select(
        F.lit(int(day)).alias("day"), "hour", "gender", "age", "city_level",
        F.lit(0.0).alias("login_freq"), "active_level", F.lit(0.0).alias("click_prefer"),
        F.lit(0.0).alias("stay_time"), "title_length", "cover_pics", "quality_score", "account_score",
        F.lit(0.0).alias("attract_point"), "read_time", "read_complete", F.lit(0.0).alias("title_emotion"),
        F.lit(0.0).alias("title_attract"), "channel_click_rate", "channel_like_rate",
        "channel_comment_rate", "channel_id", "algorithm_rate",
        F.col("algorithm_id").try_cast("long").alias("algorithm_id"), "label", "user_id", "item_id",
        "is_weekend", "title_ellipsis", *joins.SCORE_COLUMNS[:4], "network", "hq_tag_score",
        *tables.ACCOUNT_SCORES)
    out = out.select(*SAMPLE_COLUMNS)
    return filters.require_non_negative(out, [c for c in SAMPLE_COLUMNS if c != "network"])


def build_samples(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY,
                  table: str | None = None) -> DataFrame:
    """Build the day's 41-column labelled sample table and publish it as day D's partition."""
    table = table or run_dir(spark, "samples")
    storage.replace_partition(sample_table(spark, root, day).drop("day"), table, {"day": day})
    stored = storage.read_table(spark, table).where(F.col("day") == int(day))
    return stored.select(*SAMPLE_COLUMNS)


def history_features(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, hours: int = 72) -> DataFrame:
    """Labelled samples with the reader's and the article's clicks and exposures of the hours before, and how
    often the reader was shown the article.

    Models that train on these columns learn from the past only.
    """
    own = materialize(labelled(spark, root, day).select("user_id", "item_id", "hour_key", "label"), "samples")
    raw = tables.load(spark, root, "raw_actions")
    past = raw.where(days.in_hours_of_days("hour_key", days.days_back(day, range(-(-hours // 24) + 1))))
    action = F.col("action")
    click, shown = action == codes.CLICK, action == codes.RATE_EXPOSURE
    rated = past.where(click | shown)
    out = history.trailing_counts(own, rated, ["user_id"], {"user_clicks": click, "user_exposures": shown}, hours)
    out = history.trailing_counts(out, rated, ["item_id"], {"item_clicks": click, "item_exposures": shown}, hours)
    seen = action.isin(codes.RATE_EXPOSURE, codes.LABEL_EXPOSURE)
    return history.trailing_counts(out, past.where(seen), ["user_id", "item_id"], {"seen": seen}, hours)
