from clickweave import days
from clickweave.functions.columns import (age_band, hour_of_key, is_weekend, json_field, split_tags, valid_exposure,
                                          weekday, whitespace_tokens)


def test_age_band_edges(spark):
    df = spark.createDataFrame([(0,), (1,), (11,), (12,), (50,), (51,), (None,)], "age long")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["", "1-11", "1-11", "12-15", "41-50", "", None]


def test_hour_of_key(spark):
    df = spark.createDataFrame([(2024011508,), (2024,), (20240115,), (2024011523,)], "k long")
    assert [r[0] for r in df.select(hour_of_key("k")).collect()] == [8, -1, -1, 23]


def test_weekday_and_weekend(spark):
    row = spark.range(1).select(weekday(20240114), is_weekend(20240114), weekday(20240115), is_weekend(20240115),
                                weekday(20240120), is_weekend(20240120), weekday(20240230)).first()
    assert tuple(row) == (0, 1, 1, 0, 6, 1, None)


def test_valid_exposure_rules(spark):
    # Made-up exposure payloads covering each branch of the rule.
    rows = [("IOS", '{"behavior_type": 1}', True), ("IOS", '{"behavior_type": 0}', False),
            ("WEB", '{"behavior_type": 0}', True), ("WEB", '{"behavior_type": 1}', False),
            (None, '{"behavior_type": 0}', True), ("ANDROID", '{"behavior_type": 0, "x"', False),
            ("ANDROID", '{"behavior_type": "0"}', True), ("IOS", '{"behavior_type": "2"}', True),
            ("ANDROID", '{"behavior_type": 0.0}', False), ("ANDROID", '{"behavior_type": "a"}', False),
            ("ios", '{"behavior_type": 1}', False), ("ios", '{"behavior_type": 0}', True),
            ("WEB", None, False), ("WEB", '""', False), ("WEB", "null", False), ("WEB", '{"algorithm_id": 1}', False)]
    df = spark.createDataFrame(rows, "platform string, ext string, want boolean")
    got = df.select(valid_exposure("platform", "ext").alias("v"), "want").collect()
    assert [r.v for r in got] == [r.want for r in got]


def test_json_field_default(spark):
    # Made-up payloads, one deliberately broken.
    df = spark.createDataFrame([('{"algorithm_id": "12"}',), ('{"algorithm_id": 7}',), ("{bad",), (None,),
                                ('{"algorithm_id": null}',)], "s string")
    assert [r[0] for r in df.select(json_field("s", "algorithm_id")).collect()] == ["12", "7", "-1", "-1", "-1"]


def test_tokens(spark):
    df = spark.createDataFrame([(" a  b\tB ",), ("",), (None,), ("x|y||x",)], "s string")
    got = df.select(whitespace_tokens("s"), split_tags("s")).collect()
    assert got[0][0] == ["a", "b", "B"]
    assert got[1][0] == []
    assert got[3][1] == ["x", "y"]


def test_day_arithmetic():
    assert days.days_back(20170727, range(7)) == list(range(20170721, 20170728))
    assert days.month_of_snapshot(20240110) == 202311
    assert days.month_of_snapshot(20240111) == 202312
    assert days.month_of_snapshot(20240310) == 202401
    assert days.month_of_snapshot(20240311) == 202402
    assert days.shift(20240301, -1) == 20240229


def test_hour_window_predicate_is_literal(spark):
    df = spark.createDataFrame([(2024031423,), (2024031500,), (2024031223,), (2024031123,)], "hour_key long")
    got = sorted(r[0] for r in df.where(days.in_hours_of_days("hour_key", [20240312, 20240313, 20240314])).collect())
    assert got == [2024031223, 2024031423]
