"""Day-keyed building blocks for jobs that cover several run days in one plan.

A multi-day job carries a ``day`` column through every join and aggregate
instead of running one plan per day: the log is scanned once, each join
shuffles once for all days, and outputs are written partitioned by day.
Lookups dated by their own day (item snapshots, topics, profiles) are fanned
out to the run days they apply to, by calendar-day lag.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave import days as _days
from clickweave.functions.columns import age_band
from clickweave.operators.actions import valid_users


def key_to_date(col: Column | str) -> Column:
    """The date of a ``yyyyMMdd`` key column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c.cast("string"), F.lit("yyyyMMdd")).cast("date")


def fan_out(df: DataFrame, own_day: str, run_days: Iterable[int], min_lag: int, max_lag: int | None,
            out: str = "day") -> DataFrame:
    """Pair each row with every run day d where min_lag <= d - own_day <= max_lag (calendar days).

    ``max_lag`` None means any later day.  The run days are a literal list,
    so the pairing is a generator over a constant array, not a join.
    """
    targets = sorted({int(d) for d in run_days})
    arr = F.expr("array(" + ", ".join(f"DATE'{_days.to_date(d).isoformat()}'" for d in targets) + ")")
    own = key_to_date(own_day)

    def keep(t: Column) -> Column:
        lag = F.datediff(t, own)
        cond = lag >= min_lag
        return cond & (lag <= max_lag) if max_lag is not None else cond

    picked = df.select("*", F.explode(F.filter(arr, keep)).alias("_run_date"))
    return picked.withColumn(out, F.date_format("_run_date", "yyyyMMdd").cast("long")).drop("_run_date")


def profiles_in_force(profiles: DataFrame, run_days: Iterable[int]) -> DataFrame:
    """The profiles that are their reader's latest on any run day: ``user_id, profile, run_days``.

    A profile holds from its own day until the reader's next one, so it is one
    row with a list of run days however many it serves, and is parsed once.  Of
    several profiles of one day the largest text counts.
    """
    targets = F.array(*[F.lit(d).cast("long") for d in sorted({int(d) for d in run_days})])
    dated = profiles.where(F.col("user_id").isNotNull() & F.col("profile").isNotNull() & key_to_date("day").isNotNull()
                           & (F.col("day") <= F.array_max(targets)))
    newer = F.lag("day").over(Window.partitionBy("user_id").orderBy(F.desc("day"), F.desc("profile")))
    return dated.withColumn("_newer", newer).select("user_id", "profile", F.filter(
        targets, lambda d: (d >= F.col("day")) & (F.col("_newer").isNull() | (d < F.col("_newer")))).alias("run_days")).where(F.size("run_days") > 0)


def enrich_days(raw: DataFrame, users: DataFrame, run_days: Iterable[int], action_codes: Iterable[str],
                columns: Iterable[str]) -> DataFrame:
    """The enriched log of several days in one plan, with a ``day`` column (the arrival day).

    Each day joins the snapshot of its own month, so the join key is
    (snapshot month, user).
    """
    run_days = sorted({int(d) for d in run_days})
    months = {d: _days.month_of_snapshot(d) for d in run_days}
    month_of_day = F.expr("map(" + ", ".join(f"{d}, {m}" for d, m in months.items()) + ")")
    acts = (raw.where(_days.in_hours_of_days("hour_key", run_days) & F.col("action").isin(list(action_codes)))
            .withColumn("day", F.floor(F.col("hour_key") / 100).cast("long"))
            .withColumn("month_key", F.element_at(month_of_day, F.col("day"))))
    snap = (valid_users(users.where(F.col("month_key").isin(sorted(set(months.values())))))
            .select("month_key", "user_id", "gender", "age", "city_id"))
    joined = acts.join(snap, ["month_key", "user_id"], "inner")
    cols = [c for c in columns if c != "age_band"]
    return joined.select("day", *cols, age_band("age").alias("age_band")).select("day", *columns)


def tag_first_days(item_tags: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Per item: its (level, tag, first day) list for the given tag levels (bounded per item)."""
    firsts = (item_tags.where(F.col("tag_level").isin(list(levels)))
              .groupBy(F.trim("item_id").try_cast("long").alias("item_id"), "tag_level", "tag_id")
              .agg(F.min("day").alias("first_day")))
    return firsts.groupBy("item_id").agg(F.collect_list(F.struct(
        F.col("tag_level").alias("level"), F.col("tag_id").alias("tag"), "first_day")).alias("tag_list"))


def tags_as_of(tag_list: Column, level: int, day: Column) -> Column:
    """Sorted distinct tags of one level first seen on or before ``day``."""
    picked = F.filter(tag_list, lambda t: (t["level"] == level) & (t["first_day"] <= day))
    return F.array_sort(F.array_distinct(F.transform(picked, lambda t: t["tag"])))
