"""Reports: class balance, histograms, segment means, cluster profiles, breakdowns.

Reports that list a fixed set of bins or segments build that list as a small
literal frame and left-join the counts to it, so empty bins show as zeros.
Every report is one grouped aggregate with partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave import codes


def class_balance(df: DataFrame, by: str | None = None, label: str = "label") -> DataFrame:
    """Positives, negatives and positives / negatives (null for no negatives), overall or per ``by``."""
    split = F.lit("all") if by is None else F.col(by).cast("string")
    return (df.groupBy(split.alias("split"))
            .agg(F.count_if(F.col(label) == 1).alias("positives"),
                 F.count_if(F.col(label) == 0).alias("negatives"))
            .withColumn("ratio", F.try_divide(F.col("positives").cast("double"), F.col("negatives").cast("double"))))


# Left-closed bins of activity level: <0.5, [0.5,1), [1,2) .. [8,9), >=9.
ACTIVITY_EDGES = (0.5, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0)


def bin_of(col: str | F.Column, edges: Sequence[float]) -> F.Column:
    """Left-closed bin number of a value: 0 below the first edge, i for [edge i-1, edge i)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    expr = expr.when(c < edges[0], F.lit(0))
    for i in range(1, len(edges)):
        expr = expr.when(c < edges[i], F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def label_histogram(df: DataFrame, col: str, edges: Sequence[float] = ACTIVITY_EDGES,
                    label: str = "label") -> DataFrame:
    """Rows per (bin, label) for every bin and both labels, zeros included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(b, lab) for b in range(len(edges) + 1) for lab in (0, 1)],
                                 "bin int, label int")
    counts = (df.where(F.col(col).isNotNull()).groupBy(bin_of(col, edges).alias("bin"), F.col(label).alias("label"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return (grid.join(counts, ["bin", "label"], "left")
            .select("bin", "label", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


# Segment codes of a pivot weight w: 10 all, 20 w>0, 0 w=0, 1..5 open tenths up to 0.5, 6 w>0.5.
SEGMENT_CODES = (10, 20, 0, 1, 2, 3, 4, 5, 6)


def segment_codes(w: F.Column, include_all: bool = True) -> F.Column:
    """Array of the segment codes a user with pivot weight ``w`` belongs to."""
    opts = []
    if include_all:
        opts.append(F.lit(10))
    opts.append(F.when(w > 0, F.lit(20)))
    opts.append(F.when(w == 0, F.lit(0)))
    for k in range(1, 6):
        lo, hi = (k - 1) / 10, k / 10
        opts.append(F.when((w > lo) & (w < hi), F.lit(k)))
    opts.append(F.when(w > 0.5, F.lit(6)))
    return F.filter(F.array(*opts), lambda x: x.isNotNull())


def segment_means(weights: DataFrame, pivot_weight: F.Column, values_col: str, width: int,
                  include_all: bool = True) -> DataFrame:
    """Users and per-position means of ``values_col`` for each segment of the pivot weight."""
    spark = weights.sparkSession
    seg_list = [c for c in SEGMENT_CODES if include_all or c != 10]
    exploded = weights.select(F.explode(segment_codes(pivot_weight, include_all)).alias("segment"),
                              F.col(values_col).alias("v"))
    aggs = [F.avg(F.col("v")[i]).alias(f"m{i}") for i in range(width)]
    stats = exploded.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), *aggs)
    codes_df = spark.createDataFrame([(c,) for c in seg_list], "segment int")
    joined = codes_df.join(stats, "segment", "left")
    return joined.select("segment", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                         F.when(F.col("users").isNull(), F.lit(None).cast(T.ArrayType(T.DoubleType())))
                         .otherwise(F.array(*[F.col(f"m{i}") for i in range(width)])).alias("means"))


def cluster_of(weights: F.Column) -> F.Column:
    """Position of the largest weight (ties to the smallest position), -1 if all weights are 0."""
    return (F.when(F.forall(weights, lambda x: x == 0), F.lit(-1))
            .otherwise((F.array_position(weights, F.array_max(weights)) - 1).cast("int")))


def cluster_profile(assigned: DataFrame, values_col: str, width: int, cluster_col: str = "cluster") -> DataFrame:
    """Sum, mean, max and min of every weight position per cluster, as four rows per cluster."""
    v = F.col(values_col)
    aggs = []
    for stat, fn in (("sum", F.sum), ("mean", F.avg), ("max", F.max), ("min", F.min)):
        aggs += [fn(v[i]).alias(f"{stat}_{i}") for i in range(width)]
    stats = assigned.groupBy(cluster_col).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(stat).alias("stat"),
                              F.array(*[F.col(f"{stat}_{i}").cast("double") for i in range(width)]).alias("values"))
                     for stat in ("sum", "mean", "max", "min")])
    return stats.select(F.col(cluster_col).cast("int").alias("cluster"), F.inline(rows))


def breakdown_grid(spark: SparkSession) -> DataFrame:
    """The fifteen (dimension, value) rows of an audience breakdown."""
    rows = [("all", "all")] + [("gender", str(g)) for g in codes.RATE_GENDERS]
    rows += [("age_band", b) for b in codes.AGE_BAND_LABELS]
    rows += [("city_level", str(c)) for c in codes.CITY_LEVELS]
    return spark.createDataFrame(rows, "dimension string, value string")


def _breakdown_values(df: DataFrame) -> DataFrame:
    pairs = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").cast("string").alias("value")),
        F.struct(F.lit("age_band").alias("dimension"), F.col("age_band").alias("value")),
        F.struct(F.lit("city_level").alias("dimension"), F.col("city_level").cast("string").alias("value")))
    return df.select("*", F.inline(pairs))


def audience_breakdown(df: DataFrame, distinct_users: bool) -> DataFrame:
    """Users (distinct) or rows per breakdown value; ``df`` has gender, age_band, city_level, user_id."""
    spark = df.sparkSession
    grid = breakdown_grid(spark)
    # The grid is the fixed list of fifteen breakdown values.
    vals = _breakdown_values(df).select("dimension", "value", "user_id").join(
        F.broadcast(grid), ["dimension", "value"], "left_semi")
    if distinct_users:
        counted = (vals.select("dimension", "value", "user_id").distinct()
                   .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n")))
    else:
        counted = vals.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counted, ["dimension", "value"], "left").select(
        "dimension", "value", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def group_aggregate(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Grouped maximum, average, sum and row count of one column."""
    return df.groupBy(*keys).agg(F.max(col).alias(f"max_{col}"), F.avg(col).alias(f"avg_{col}"),
                                 F.sum(col).alias(f"sum_{col}"), F.count(F.lit(1)).alias("rows"))
