import datetime as dt
import tempfile
from collections import Counter

from clickweave.sources.tables import SCHEMAS
from clickweave.streaming import action_counts


def _rows(start_minute, n):
    # Made-up log rows, two seconds apart; one code outside the kept sub-streams.
    base = dt.datetime(2024, 3, 15, 10, 0, 0)
    out = []
    for i in range(n):
        ts = base + dt.timedelta(minutes=start_minute, seconds=2 * i)
        code = ("0X8A01", "0X8A02", "0X8A05", "0X9B11")[i % 4]
        out.append((2024031510, i, code, 5, "", "{}", "IOS", ts))
    return out


def _expected(rows):
    c = Counter()
    for r in rows:
        if r[2] in action_counts.STREAM_CODES:
            ts = r[7]
            start = ts.replace(second=0) + dt.timedelta(seconds=30 * (ts.second // 30))
            c[start] += 1
    return c


def test_counts_survive_restart(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    source, out, ckpt = f"{folder}/in", f"{folder}/out", f"{folder}/ckpt"
    first, second = _rows(0, 40), _rows(1, 40) + _rows(5, 10)
    spark.createDataFrame(first, SCHEMAS["raw_actions"]).coalesce(1).write.parquet(f"{source}/batch=a")
    action_counts.run_to_end(spark, source, out, ckpt, glob="*.parquet")
    spark.createDataFrame(second, SCHEMAS["raw_actions"]).coalesce(1).write.parquet(f"{source}/batch=b")
    action_counts.run_to_end(spark, source, out, ckpt, glob="*.parquet")
    action_counts.run_to_end(spark, source, out, ckpt, glob="*.parquet")
    got = {r.window_start: r.messages for r in action_counts.read_counts(spark, out).collect()}
    want = _expected(first + second)
    assert got == dict(want)
    assert all((r.window_end - r.window_start).total_seconds() == 30
               for r in action_counts.read_counts(spark, out).collect())
