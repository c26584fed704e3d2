"""Attribution, strategy comparison, interest bands and calibration on rows whose results are worked out directly.  All rows are made up."""

import datetime as dt
import math
import random
import uuid
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clickweave.operators import attribution, experiments, predictions, rates

NOON = dt.datetime(2024, 3, 15, 12)


def test_clicks_find_their_latest_exposure(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, 0, 1, 1, 1, 1, 2]), rng.choice([None, 7, 8]), rng.choice(["0X8A01", "0X8A02", "0X8A05", "other"]),
             NOON + dt.timedelta(seconds=rng.randint(0, 60))) for _ in range(600)]
    want = []
    for user, item, action, at in rows:
        if action == "0X8A02":
            shown = [t for u, i, a, t in rows if a in ("0X8A01", "0X8A05") and user and item and (u, i) == (user, item) and t <= at]
            want.append((user, item, at, max(shown, default=None), (at - max(shown)).total_seconds() if shown else None))
    made = spark.createDataFrame(rows, "user_id long, item_id long, action string, ts timestamp").repartition(4)
    assert Counter(tuple(r) for r in attribution.attribute_clicks(made).collect()) == Counter(want)


def test_an_active_reader_is_spread_by_article(spark):
    made = spark.range(20_000).select(
        F.lit(1).cast("long").alias("user_id"), (F.col("id") % 500).alias("item_id"), F.lit("0X8A02").alias("action"), F.timestamp_seconds("id").alias("ts"))
    counts = attribution.attribute_clicks(made).groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in counts.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 4 and max(sizes) < 10_000


def test_strategy_errors_follow_the_formula(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 30), rng.choice(["0X8A01", "0X8A01", "0X8A02", "other"]), rng.choice(["a b", "b\t b  c", " a", "", None])) for _ in range(900)]
    rows += [(u, a, "even") for u in (1, 2) for a in ["0X8A02"] + ["0X8A01"] * 3] + [(1, "0X8A01", "one"), (1, "0X8A02", "one"), (2, "0X8A02", "unseen")]
    cells = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for user, action, tokens in rows:
        for token in set((tokens or "").split()):
            if action != "other":
                cells[token][user][action == "0X8A01"] += 1
    got = {r.token: r for r in experiments.strategy_rates(spark.createDataFrame(rows, "user_id long, action string, strategy_id string")).collect()}
    assert set(got) == {"a", "b", "c", "even", "one"}
    for token, r in got.items():
        own = list(cells[token].values())
        n, clicks, exposures = len(own), sum(c for c, _ in own), sum(e for _, e in own)
        assert (r.readers, r.clicks, r.exposures, r.rate) == (n, clicks, exposures, clicks / exposures)
        error = math.sqrt(n / (n - 1) * sum((c - r.rate * e) ** 2 for c, e in own)) / exposures if n > 1 else None
        assert r.std_error == error if token in ("one", "even") else math.isclose(r.std_error, error, rel_tol=1e-12)


def test_all_interest_bands(spark):
    weights = {1: None, 2: [], 3: [(5, -0.1)], 4: [(5, 0.05)], 5: [(5, 0.9), (5, 0.1)], 6: [(5, 0.2)], 7: [(5, 0.3)], 8: [(5, 0.4)], 9: [(5, 0.5)], 10: [(6, 0.5)]}
    profiles = spark.createDataFrame([(u, w) for u, w in weights.items() if w is not None], "user_id long, entries array<struct<id:int,weight:double>>")
    actions = [(u, "0X8A01", 70) for u in weights for _ in range(u)] + [(u, "0X8A02", 70) for u in weights] + [(4, "0X8A02", 99), (4, "other", 70)]
    got = rates.click_rate_by_interest(
        spark.createDataFrame(actions, "user_id long, action string, item_id long"),
        spark.createDataFrame([(70, 5), (70, 5), (70, 77)], "item_id long, channel_id long"), profiles).collect()
    # the article also lies in channel 77, which no profile names
    both = {-1: [1], 0: [2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 10], 1: [4], 2: [5], 3: [6], 4: [7], 5: [8], 6: [9]}
    assert {r.band: (r.clicks, r.exposures) for r in got} == {b: (len(u) * (2 if b == -1 else 1), sum(u) * (2 if b == -1 else 1)) for b, u in both.items()}
    nothing = rates.click_rate_by_interest(spark.createDataFrame([], "user_id long, action string, item_id long"),
                                           spark.createDataFrame([], "item_id long, channel_id long"), profiles).collect()
    assert sorted(tuple(r) for r in nothing) == [(b, 0, 0, None) for b in range(-1, 7)]


def test_prediction_lines_are_sorted_and_binned(spark, tmp_path):
    line = lambda label, score: f'{{"label": {label}, "probabilities": {{"values": [0.5, {score}]}}}}'
    good = [(1.0, 0.3), (0, 0.29999999999999993), (1, 0.1), (0, 1.0), (1, 0.9), (1, 0), (0, 1.5), (0, -0.1), (1, 0.7000000000000001), (1, 0.7)]
    bad = ["", "  {", '{"label": 2, "probabilities": {"values": [0, 1]}}', '"text" \\ é']
    folder = str(tmp_path / "lines")
    predictions.sort_lines(spark.createDataFrame([(line(*x),) for x in good] + [(x,) for x in bad], "line string"), folder)
    assert sorted(r.value for r in predictions.bad_lines(spark, folder).collect()) == sorted(bad)
    records = predictions.good_records(spark, folder)
    assert Counter((r.label, r.score) for r in records.collect()) == Counter((float(a), float(b)) for a, b in good)
    assert {r.bin: (r.rows, r.clicks) for r in predictions.calibration(records).collect()} == {
        0: (1, 1), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (0, 0), 5: (0, 0), 6: (0, 0), 7: (2, 2), 8: (0, 0), 9: (2, 1)}
    predictions.sort_lines(spark.createDataFrame([], "line string"), folder)
    assert predictions.calibration(predictions.good_records(spark, folder)).where("rows = 0 and click_rate is null").count() == 10
