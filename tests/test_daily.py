"""Day-keyed plans give each day the rows a single-day plan gives it."""

from collections import Counter

from pyspark.sql import functions as F

from clickweave.operators import daily
from clickweave.plans import features as feat


def test_fan_out_by_calendar_lag(spark):
    df = spark.createDataFrame([(20240229,), (20240301,), (20240305,)], "fday long")
    got = sorted((r.fday, r.day) for r in daily.fan_out(df, "fday", [20240301, 20240303], 0, 3).collect())
    assert got == [(20240229, 20240301), (20240229, 20240303), (20240301, 20240301), (20240301, 20240303)]


def test_a_profile_is_one_row_for_all_days_it_serves(spark):
    # made-up profiles: two of one day, one too new, one without a text and one with an impossible date
    rows = [(20240228, 1, "old"), (20240301, 1, "b"), (20240301, 1, "a"), (20240304, 1, "new"), (20240309, 1, "late"), (20240302, 2, None),
            (20240301, 2, "only"), (20240231, 3, "x"), (20240301, None, "y")]
    df = spark.createDataFrame(rows, "day long, user_id long, profile string")
    got = sorted(tuple(r) for r in daily.profiles_in_force(df, [20240229, 20240302, 20240303, 20240304, 20240305]).collect())
    assert got == [(1, "b", [20240302, 20240303]), (1, "new", [20240304, 20240305]), (1, "old", [20240229]),
                   (2, "only", [20240302, 20240303, 20240304, 20240305])]


def test_tags_as_of(spark):
    df = spark.createDataFrame([([(16, 5, 20240310), (16, 7, 20240316), (17, 9, 20240301)],)],
                               "t array<struct<level:int,tag:bigint,first_day:bigint>>")
    row = df.select(daily.tags_as_of(F.col("t"), 16, F.lit(20240315)), daily.tags_as_of(F.col("t"), 17, F.lit(20240315))).first()
    assert row[0] == [5] and row[1] == [9]


def test_multi_day_feature_rows_equal_single_day(spark, sf001):
    maps = feat.vocab_maps(spark, sf001)
    both = feat.feature_rows_days(spark, sf001, [20240313, 20240315], maps=maps)
    cols = ["day", "user_id", "item_id", "hour_key", "label", "channel_id", "channel_click_rate", "algorithm_rate",
            "active_level", "user_read_time", "click_rate", "likes", "item_channel_hot", "user_channels"]

    def rows(df):
        return Counter(repr(tuple(r)) for r in df.select(*cols).collect())

    for d in (20240313, 20240315):
        single = feat.feature_rows(spark, sf001, d, maps=maps)
        assert rows(single) == rows(both.where(F.col("day") == d))
        assert single.count() > 0
