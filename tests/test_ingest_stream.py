"""The action log as a stream into day partitions.  All log rows are made up for the test."""

import datetime as dt
import random
import time
from collections import Counter

from clickweave.sources.tables import SCHEMAS
from clickweave.streaming import ingest


def made_up_log(n=300):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        ts = dt.datetime(2024, 3, 15, 12) + dt.timedelta(minutes=rng.randint(-2000, 700), microseconds=i)
        arrival = int((ts + dt.timedelta(hours=rng.choice([0, 0, 0, 30]))).strftime("%Y%m%d%H"))
        rows.append((arrival, rng.choice([None, 0, i]), rng.choice(["0X8A01", "junk"]), rng.choice([None, 5]), rng.choice([None, ""]),
                     rng.choice(["{}", None, "not json"]), rng.choice(["IOS", None]), ts))
    return rows


def test_restarts_lose_and_repeat_nothing(spark, tmp_path):
    rows = made_up_log()
    sent = rows + random.Random(2).choices(rows, k=150)  # clients send some rows again
    random.Random(3).shuffle(sent)
    source, table, checkpoint = (str(tmp_path / x) for x in ("in", "table", "checkpoint"))

    def land(part):
        spark.createDataFrame(part, SCHEMAS["raw_actions"]).repartition(3).write.mode("append").parquet(source)

    land(sent[:150])
    query = ingest.start_ingest(ingest.read_log(spark, source, max_files_per_trigger=1), table, checkpoint, interval="0 seconds")
    while query.isActive and not query.lastProgress:
        time.sleep(0.05)
    query.stop()  # somewhere between the files
    for part in (sent[150:300], sent[300:], []):
        if part:
            land(part)
        ingest.start_ingest(ingest.read_log(spark, source), table, checkpoint).awaitTermination()

    stored = spark.read.parquet(table)
    assert Counter(tuple(r) for r in stored.select(*SCHEMAS["raw_actions"].names).collect()) == Counter(rows)
    days, late = Counter(), Counter()
    for r in rows:
        day = int(r[7].strftime("%Y%m%d"))
        days[day] += 1
        late[day] += r[7] < dt.datetime.strptime(str(r[0]), "%Y%m%d%H")
    assert {r.day: (r.rows, r.late) for r in ingest.stored_days(spark, table).collect()} == {d: (days[d], late[d]) for d in days}


def test_null_and_empty_fields_are_different_rows(spark):
    rows = [(1, None, "a"), (1, "a", None), (1, "", "a"), (1, None, "a"), (None, None, None), (None, None, None)]
    made = spark.createDataFrame(rows, "x int, y string, z string")
    assert Counter(tuple(r) for r in ingest.without_retries(made).collect()) == Counter(set(rows))
