"""Repeatable sampling and splitting by row-key hash.

A row's outcome depends only on the seed, a per-stage salt and its key
columns (``unit_hash``), never on partitioning or task order, so re-runs and
re-tries of lost tasks give the same rows, and identical rows share their
fate.  Fractions that depend on totals read one small aggregate first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import unit_hash

SAMPLE_KEY = ("user_id", "item_id", "hour_key", "action")


def split_column(keys: Sequence[str], weights: Sequence[float] = (0.7, 0.3),
                 names: Sequence[str] = ("train", "test"), seed: int = 0, salt: str = "split") -> F.Column:
    """Name of the split each row falls in, by cumulative weight thresholds on the key hash."""
    total = float(sum(weights))
    u = unit_hash(keys, salt, seed)
    acc = 0.0
    expr = None
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def split_train_test(df: DataFrame, keys: Sequence[str] = SAMPLE_KEY, weights: Sequence[float] = (0.7, 0.3),
                     seed: int = 0) -> DataFrame:
    """Every row with a ``split`` of 'train' or 'test': disjoint, exhaustive and repeatable."""
    return df.withColumn("split", split_column(keys, weights, ("train", "test"), seed))


def sample_fraction(df: DataFrame, keys: Sequence[str] = SAMPLE_KEY, fraction: float = 0.5,
                    seed: int = 0, salt: str = "fraction") -> DataFrame:
    """A Bernoulli sample by key hash: a row is kept when its hash is below ``fraction``."""
    if fraction >= 1:
        return df
    return df.where(unit_hash(keys, salt, seed) < F.lit(float(fraction)))


def sample_to_size(df: DataFrame, keys: Sequence[str] = SAMPLE_KEY, target: int = 10_000,
                   seed: int = 0) -> DataFrame:
    """Mark about ``target`` rows 'train' and the rest 'test', fraction min(1, target / rows)."""
    rows = df.count()
    fraction = 1.0 if rows == 0 else min(1.0, float(target) / rows)
    u = unit_hash(keys, "size", seed)
    return df.withColumn("split", F.when(u < F.lit(fraction), F.lit("train")).otherwise(F.lit("test")))


def downsample_negatives(df: DataFrame, keys: Sequence[str] = SAMPLE_KEY, ratio: float = 2.0,
                         seed: int = 0, label: str = "label") -> DataFrame:
    """All positives, and negatives kept with probability min(1, ratio * positives / negatives)."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    p, n = int(counts["p"] or 0), int(counts["n"] or 0)
    keep = 0.0 if n == 0 or p == 0 else min(1.0, ratio * p / n)
    u = unit_hash(keys, "negatives", seed)
    return df.where((F.col(label) == 1) | ((F.col(label) == 0) & (u < F.lit(keep))))


def sample_ladder(df: DataFrame, keys: Sequence[str] = SAMPLE_KEY,
                  fractions: Sequence[float] = (0.2, 0.4, 0.6, 0.8, 1.0), seed: int = 0) -> DataFrame:
    """Independent samples at several fractions, each row tagged with its ``fraction``.

    One scan: every row is paired with each fraction, and the hash is salted
    with the fraction itself, so the samples are independent, not nested.
    """
    tagged = df.withColumn("fraction", F.explode(F.array(*[F.lit(float(f)) for f in fractions])))
    salt = F.concat(F.lit("ladder-"), F.col("fraction").cast("string"))
    u = unit_hash(keys, salt, seed)
    return tagged.where((F.col("fraction") >= 1.0) | (u < F.col("fraction")))
