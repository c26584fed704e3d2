"""Declared schemas of the input tables and partition-aware scans.

Tables are read with declared schemas (never inferred) and bound by column
name.  Every scan helper returns a lazy DataFrame whose filters are literal
predicates on the partition columns, so Catalyst pushes them into the Parquet
reader (see ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickweave import codes, days

L, I, S, D, F_, SH = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                      T.FloatType(), T.ShortType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "raw_actions": _schema(("hour_key", L), ("user_id", L), ("action", S), ("item_id", L),
                           ("strategy_id", S), ("ext_info", S), ("platform", S),
                           ("ts", T.TimestampType())),
    "users": _schema(("month_key", L), ("user_id", L), ("gender", L), ("age", L),
                     ("login_count", L), ("recent_login_count", L), ("city_id", L)),
    "user_activity": _schema(("day", L), ("user_id", L), ("active_level", D)),
    "profiles": _schema(("day", L), ("user_id", L), ("profile", S)),
    "interactions": _schema(("hour_key", L), ("type", I), ("item_ref", S), ("user_id", L)),
    "ranker_scores": _schema(("hour_key", L), ("user_id", L), ("content_id", S), ("network", S),
                             ("doc_score", D), ("user_model_score", D), ("hot_score", D),
                             ("tag_score", D), ("hq_tag_score", D)),
    "item_features": _schema(("day", L), ("item_id", L), ("content_id", S), ("source_id", L),
                             ("title_length", I), ("cover_pics", SH), ("quality_score", D),
                             ("account_score", D), ("stay_time", L), ("completion", D),
                             ("avg_stay_time", D), ("title_ellipsis", L), ("read_score", D),
                             ("click_score", D), ("like_score", D), ("comment_score", D),
                             ("health_score", D), ("res_score", D)),
    "item_tags": _schema(("day", L), ("item_id", S), ("source_id", S), ("tag_id", L),
                         ("tag_weight", F_), ("tag_level", L), ("content_id", S)),
    "item_topics": _schema(("day", L), ("item_id", L), ("topics", T.ArrayType(F_))),
    "cities": _schema(("city_id", L), ("city_name", S), ("city_level", L)),
    "channel_catalog": _schema(("channel_id", L), ("name", S), ("parent_id", L), ("level", I),
                               ("day", L)),
    "prediction_lines": _schema(("line", S)),
}

ACCOUNT_SCORES = ("read_score", "click_score", "like_score", "comment_score", "health_score",
                  "res_score")


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_partitions(df: DataFrame, hours: Iterable[int] | None = None,
                    column: str = "hour_key") -> DataFrame:
    """Rows of listed hour partitions, or the whole table when ``hours`` is None."""
    if hours is None:
        return df
    return df.where(df[column].isin([int(h) for h in hours]))


def scan_day_window(df: DataFrame, day: int, offsets: Iterable[int] = days.DAY_PRESETS["look_back_8"],
                    column: str = "day") -> DataFrame:
    """Rows of a daily table whose day is ``day`` minus one of ``offsets`` calendar days."""
    return df.where(days.in_days(df[column], days.days_back(day, offsets)))


def scan_hour_window(df: DataFrame, day: int, offsets: Iterable[int] = (1, 2, 3),
                     column: str = "hour_key") -> DataFrame:
    """Rows of an hourly table in the 24 hours of the selected days (by arrival hour)."""
    return df.where(days.in_hours_of_days(df[column], days.days_back(day, offsets)))


def scan_day_hours(df: DataFrame, day: int, column: str = "hour_key") -> DataFrame:
    """Rows of an hourly table that arrived in the 24 hours of ``day``."""
    first, last = days.hour_range(day)
    return df.where(df[column].between(first, last))


def scan_month_snapshot(users: DataFrame, day: int, lag_days: int = 10) -> DataFrame:
    """Rows of the monthly snapshot that applies to ``day``."""
    return users.where(users["month_key"] == days.month_of_snapshot(day, lag_days))


def actions_of_day(raw: DataFrame, day: int, action_codes: Iterable[str] = codes.INGEST_CODES) -> DataFrame:
    """One day's hourly action rows with the kept action codes."""
    return scan_day_hours(raw, day).where(raw["action"].isin(list(action_codes)))
