"""Labelled samples: clicks are positives, valid never-clicked exposures negatives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave import codes
from clickweave.functions.columns import hour_of_key, is_weekend, json_field, valid_exposure, weekday


def with_valid_exposure(df: DataFrame) -> DataFrame:
    """Add ``valid``: whether each exposure counts (platform and JSON behaviour type)."""
    return df.withColumn("valid", valid_exposure("platform", "ext_info"))


def unclicked_exposures(enriched: DataFrame, click: str = codes.CLICK,
                        exposure: str = codes.LABEL_EXPOSURE, by: tuple[str, ...] = ()) -> DataFrame:
    """Label exposures whose (user, item) has no click anywhere in the input (per ``by`` group, such as day).

    Clicked pairs are deduplicated before the anti-join, so the shuffle carries
    each pair once however often it was clicked.  Null keys match nothing.
    """
    keys = [*by, "user_id", "item_id"]
    clicked = (enriched.where(F.col("action") == click)
               .select(*keys).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
               .distinct())
    exposures = enriched.where(F.col("action") == exposure)
    return exposures.join(clicked, keys, "left_anti").select(*enriched.columns)


def label_samples(enriched: DataFrame, click: str = codes.CLICK,
                  exposure: str = codes.LABEL_EXPOSURE, by: tuple[str, ...] = ()) -> DataFrame:
    """Clicks with label 1, then valid unclicked exposures with label 0; repeats stay."""
    positives = enriched.where(F.col("action") == click).withColumn("label", F.lit(1))
    negatives = (unclicked_exposures(enriched, click, exposure, by)
                 .where(valid_exposure("platform", "ext_info"))
                 .withColumn("label", F.lit(0)))
    return positives.unionByName(negatives)


def action_context(samples: DataFrame, day: int) -> DataFrame:
    """Hour, weekday, weekend flag, age band and algorithm id of each sample.

    Weekday and weekend are constants of the run day, folded by Catalyst.
    """
    return samples.select(
        "user_id", "item_id", "hour_key", "label",
        hour_of_key("hour_key").alias("hour"),
        weekday(int(day)).alias("weekday"),
        is_weekend(int(day)).alias("is_weekend"),
        "age_band",
        json_field("ext_info", "algorithm_id", "-1").alias("algorithm_id"))


def one_hot_slots(samples: DataFrame, cities: DataFrame, day: int) -> DataFrame:
    """Slot of each sample in the hour (24), age (60), gender (3), city-level (6) and weekday (7) blocks.

    A value outside its block gives null, meaning an all-zero block.
    """
    def slot(c, size):
        return F.when((c >= 0) & (c < size), c.cast("int"))

    levels = cities.select("city_id", "city_level").distinct()
    hour = hour_of_key("hour_key")
    return (samples.join(levels, "city_id", "left")
            .select("user_id", "item_id", "hour_key", "label",
                    slot(hour, 24).alias("hour_slot"),
                    slot(F.col("age"), 60).alias("age_slot"),
                    slot(F.col("gender"), 3).alias("gender_slot"),
                    slot(F.col("city_level"), 6).alias("city_slot"),
                    slot(weekday(int(day)), 7).alias("weekday_slot")))


