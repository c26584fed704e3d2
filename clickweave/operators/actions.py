"""Action-log enrichment: valid users of the monthly snapshot and the enriched log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave import codes
from clickweave.functions.columns import age_band
from clickweave.sources import tables

ENRICHED_COLUMNS = ("hour_key", "user_id", "action", "strategy_id", "ext_info", "gender", "age",
                    "item_id", "city_id", "age_band", "platform")


def valid_users(snapshot: DataFrame, max_age: int = 51) -> DataFrame:
    """Distinct snapshot rows with known gender, age 1..max_age-1 and at least one login."""
    return (snapshot.where((F.col("gender") > 0) & (F.col("age") > 0) & (F.col("age") < max_age)
                           & (F.col("login_count") > 0))
            .distinct())


def enrich_actions(raw: DataFrame, users: DataFrame, day: int,
                   action_codes: Iterable[str] = codes.INGEST_CODES) -> DataFrame:
    """One day's actions with the kept codes, joined to valid users, plus an age band.

    The join is keyed by user.  Both sides are shuffled by the join itself, so
    that adaptive execution may split the partition of a very active user.
    """
    actions = tables.actions_of_day(raw, day, action_codes).select(
        "hour_key", "user_id", "action", "item_id", "strategy_id", "ext_info", "platform")
    snapshot = valid_users(tables.scan_month_snapshot(users, day)).select(
        "user_id", "gender", "age", "city_id")
    joined = actions.join(snapshot, "user_id", "inner")
    return joined.select(*[c for c in ENRICHED_COLUMNS if c != "age_band"],
                         age_band("age").alias("age_band")).select(*ENRICHED_COLUMNS)


def stage_counts(raw: DataFrame, users: DataFrame, day: int,
                 action_codes: Iterable[str] = codes.INGEST_CODES) -> DataFrame:
    """Rows left after each enrichment step, as one aggregate per step stacked into rows."""
    scanned = tables.scan_day_hours(raw, day)
    counts = scanned.agg(F.count(F.lit(1)).alias("scanned"),
                         F.count_if(F.col("action").isin(list(action_codes))).alias("codes"))
    valid = valid_users(tables.scan_month_snapshot(users, day)).agg(F.count(F.lit(1)).alias("valid_users"))
    joined = enrich_actions(raw, users, day, action_codes).agg(F.count(F.lit(1)).alias("joined"))
    parts = [counts.select(F.lit("scanned").alias("stage"), F.col("scanned").alias("rows")),
             counts.select(F.lit("codes").alias("stage"), F.col("codes").alias("rows")),
             valid.select(F.lit("valid_users").alias("stage"), F.col("valid_users").alias("rows")),
             joined.select(F.lit("joined").alias("stage"), F.col("joined").alias("rows"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_filter(valid: DataFrame, activity: DataFrame, gender: int = 2, ages: tuple[int, int] = (16, 18),
                  min_activity: float = 0.2) -> DataFrame:
    """Distinct (user, gender, age, activity) of valid users in a cohort whose activity exceeds a bound."""
    people = valid.where((F.col("gender") == gender) & F.col("age").between(*ages)).select("user_id", "gender", "age")
    act = activity.where(F.col("active_level") > min_activity).select("user_id", "active_level")
    return people.join(act, "user_id", "inner").select("user_id", "gender", "age", "active_level").distinct()
