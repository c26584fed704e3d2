"""Visits, counts of the past and profiles built from clicks, against direct versions.  All rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clickweave.functions import profiles as pf
from clickweave.operators import history, profiles, sessions
from clickweave.plans import readers
from clickweave.sources import storage

START = dt.datetime(2024, 3, 14, 22, 40)
ACTIONS = "user_id long, item_id long, action string, ts timestamp"


def visits(rows, gap):
    """Direct version: walk each reader's actions in order."""
    own = defaultdict(list)
    for user, item, action, at in rows:
        if user:
            own[user].append((at, action, item))
    out = []
    for user, events in own.items():
        events.sort(key=lambda e: e[0])
        cuts = [0, *[i for i in range(1, len(events)) if events[i][0] - events[i - 1][0] > gap], len(events)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            clicked = [item for _, action, item in events[a:b] if action == "0X8A02"]
            out.append((user, events[a][0], events[b - 1][0], b - a, len(clicked), len({i for i in clicked if i is not None})))
    return Counter(out)


def test_sessions_run_across_hours_and_end_after_the_gap(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, 0, 1, 2, 3, 4]), rng.choice([None, 5, 6, 7]), rng.choice(["0X8A01", "0X8A02"]),
             START + dt.timedelta(minutes=rng.randint(0, 3000))) for _ in range(500)]
    rows += [(9, 5, "0X8A02", START + dt.timedelta(minutes=30 * k)) for k in range(6)]  # pauses of exactly the gap
    rows += [(10, 5, "0X8A02", START), (10, 5, "0X8A02", START + dt.timedelta(minutes=30, microseconds=1)), (10, 5, "0X8A02", START)]
    made = spark.createDataFrame(rows, ACTIONS).repartition(4)
    got = Counter(tuple(r) for r in sessions.reader_sessions(made).collect())
    assert got == visits(rows, dt.timedelta(minutes=30))
    assert sum(r[0] == 9 for r in got) == 1 and sum(r[0] == 10 for r in got) == 2
    assert sessions.reader_sessions(made.limit(0)).count() == 0


def test_trailing_counts_ignore_the_hour_of_the_sample_and_later(spark):
    hours = [2024022800 + h for h in range(24)] + [2024022900 + h for h in range(24)] + [2024030100 + h for h in range(24)]
    at = {h: i for i, h in enumerate(hours)}
    rng = random.Random(2)
    actions = [(rng.choice([None, 1, 2]), rng.choice(hours), rng.choice("ab")) for _ in range(800)]
    asked = [(rng.choice([None, 1, 2, 3]), rng.choice(hours[-24:])) for _ in range(60)]
    want = Counter((u, h, sum(x == u and a == "a" and 0 < at[h] - at[t] <= 30 for x, t, a in actions) if u else 0) for u, h in asked)
    samples = spark.createDataFrame(asked, "user_id long, hour_key long")
    log = spark.createDataFrame(actions, "user_id long, hour_key long, action string")
    got = history.trailing_counts(samples, log, ["user_id"], {"found": F.col("action") == "a"}, hours=30)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_built_profiles_read_back_as_the_same_interests(spark, sf001, tmp_path):
    folder = str(tmp_path / "profiles")
    for _ in range(2):  # a second run replaces the day
        interests = readers.build_interest_profiles(spark, sf001, 20240317, folder)
    stored = storage.read_table(spark, folder)
    assert stored.count() == interests.select("user_id").distinct().count() > 0
    back = profiles.profile_entries(stored).select("user_id", "model", F.explode("entries").alias("e"))
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    assert rows(back.select("user_id", "model", "e.id", "e.weight")) == rows(interests.select("user_id", "model", "id", "weight"))
    sums = interests.groupBy("user_id", "model").agg(F.sum("weight").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    assert {r.model for r in interests.select("model").distinct().collect()} <= set(pf.MODELS)
