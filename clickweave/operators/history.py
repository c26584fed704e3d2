"""Counts of what happened before a sample, for features that know the past only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.daily import key_to_date


def hour_number(hour_key: Column | str) -> Column:
    """Whole hours since 1970 of a ``yyyyMMddHH`` key, so that hours can be subtracted across days."""
    key = F.col(hour_key) if isinstance(hour_key, str) else hour_key
    return F.unix_date(key_to_date(F.floor(key / 100).cast("long"))).cast("long") * 24 + key % 100


def trailing_counts(samples: DataFrame, actions: DataFrame, keys: list[str], counts: dict[str, Column], hours: int = 72) -> DataFrame:
    """Add to each sample how many earlier actions share its ``keys``, one column per condition in ``counts``.

    Counted are the ``hours`` before the hour of the sample, which itself stays
    out.  A sample with a null key counts nothing.  Actions are summed per key and
    hour before they are sorted, so a key has one row an hour at most, however hot
    it is, and no sample is ever paired with single actions.
    """
    matched = actions.select(*keys, "hour_key", *[found.cast("long").alias(name) for name, found in counts.items()])
    asked = samples.select(*keys, "hour_key", *[F.lit(0).cast("long").alias(name) for name in counts])
    known = " and ".join(f"{key} is not null" for key in keys)
    per_hour = matched.unionByName(asked).where(known).groupBy(*keys, "hour_key").agg(*[F.sum(name).alias(name) for name in counts])
    before = Window.partitionBy(*keys).orderBy(hour_number("hour_key")).rangeBetween(-hours, -1)
    totals = per_hour.select(*keys, "hour_key", *[F.sum(name).over(before).alias(name) for name in counts])
    return samples.join(totals, [*keys, "hour_key"], "left").select(
        *[samples[c] for c in samples.columns], *[F.coalesce(totals[name], F.lit(0)).cast("long").alias(name) for name in counts])
