"""The sample table and the exports on a feed of one reader and two articles, with every value worked out by hand.

All rows are made up.  Reader 1 saw article 10 twice and clicked it once; article 11 was shown and not clicked.
"""

import datetime as dt

import pytest

from clickweave.plans import samples
from clickweave.sources.tables import SCHEMAS

DAY = 20240315
AT = dt.datetime(2024, 3, 15, 8)
EXT = '{"behavior_type": 0, "algorithm_id": 3}'
SCORES = dict(read_score=0.1, click_score=0.2, like_score=0.3, comment_score=0.4, health_score=0.5, res_score=0.6)


def item(day, item_id, **changes):
    return dict(day=day, item_id=item_id, content_id=f"c{item_id}", source_id=77, title_length=10, cover_pics=3, quality_score=8.5, account_score=0.25,
                stay_time=40, completion=0.75, avg_stay_time=1.0, title_ellipsis=0, **SCORES) | changes


TABLES = {
    "raw_actions": [dict(hour_key=DAY * 100 + hour, ts=AT, user_id=user, action=action, item_id=article, strategy_id="a", ext_info=EXT, platform="ANDROID")
                    for hour, user, action, article in [(8, 1, "0X8A01", 10), (8, 1, "0X8A01", 10), (8, 1, "0X8A02", 10), (9, 1, "0X8A05", 11),
                                                        (9, 1, "0X8A05", 10), (9, 2, "0X8A02", 10)]],
    "users": [dict(month_key=202402, user_id=1, gender=1, age=20, login_count=3, recent_login_count=1, city_id=4),
              dict(month_key=202402, user_id=2, gender=0, age=20, login_count=3, recent_login_count=0, city_id=4)],
    "user_activity": [dict(day=DAY, user_id=1, active_level=2.5)],
    "profiles": [dict(day=20240314, user_id=1, profile='{"channel_model": [{"id": 5, "weight": 0.5}], "channel_model_beta": [], "tag_model": []}')],
    "interactions": [dict(hour_key=DAY * 100 + 1, type=1, item_ref="c10", user_id=1)] + 2 * [dict(hour_key=DAY * 100 + 1, type=2, item_ref="77", user_id=1)],
    "ranker_scores": [dict(hour_key=DAY * 100 + 8, user_id=1, content_id=f"c{i}", network="WIFI", doc_score=0.1, user_model_score=0.2, hot_score=None,
                           tag_score=0.4, hq_tag_score=0.5) for i in (10, 11)],
    "item_features": [item(20240314, 10), item(20240314, 11, cover_pics=0), item(DAY, 10, completion=0.5, stay_time=30)],
    "item_tags": [dict(day=20240314, item_id=f"{i} ", source_id="77", tag_id=5, tag_weight=1.0, tag_level=16, content_id=f"c{i}") for i in (10, 11)],
    "item_topics": [dict(day=20240314, item_id=i, topics=[0.0, 0.5] + [0.0] * 332) for i in (10, 11)],
    "cities": [dict(city_id=4, city_name="X", city_level=2)],
    "channel_catalog": [dict(channel_id=c, name="n", parent_id=None, level=level, day=20240317) for c, level in [(5, 1), (6, 1), (50, 2)]],
}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feed"))
    for name, rows in TABLES.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_sample_table(spark, feed):
    got = {r.item_id: r.asDict() for r in samples.build_samples(spark, feed).collect()}
    clicked = dict(
        day=DAY, hour=8, gender=1, age=20, city_level=2, login_freq=0, active_level=2.5, click_prefer=0, stay_time=0, title_length=10, cover_pics=3,
        quality_score=8.5, account_score=0.25, attract_point=0, read_time=30, read_complete=0.5, title_emotion=0, title_attract=0, channel_click_rate=0.5,
        channel_like_rate=1, channel_comment_rate=2, channel_id=5, algorithm_rate=0.5, algorithm_id=3, label=1, user_id=1, item_id=10, is_weekend=0,
        title_ellipsis=0, doc_score=0.1, user_model_score=0.2, hot_score=0, tag_score=0.4, network="WIFI", hq_tag_score=0.5, **SCORES)
    assert got == {10: clicked, 11: clicked | dict(hour=9, cover_pics=0, read_time=0, read_complete=0, label=0, item_id=11)}


ALWAYS = {"active_level": 2.5, "quality_score": 8.5, "account_score": 0.25, "channel_click_rate": 0.5, **SCORES}
