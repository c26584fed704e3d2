"""Evaluation metrics: RMSE, area under the ROC curve and within-user AUC.

Both AUCs are computed from counts, never from a pair join.  Rows are first
reduced to (group, score) cells holding p positives and n negatives.  Scores
are cut into ranges at approximate quantiles, so a group that holds a large
share of all rows (a crawler user, or the single group of a global AUC) is
sorted range by range in parallel; the negatives below each range are added
back from a small per-range running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.session import materialize

# Number of score ranges the running sums are split into.
SCORE_RANGES = 64


def _range_edges(cells: DataFrame, score: str, ranges: int) -> list[float]:
    qs = [i / ranges for i in range(1, ranges)]
    edges = cells.approxQuantile(score, qs, 0.001) if ranges > 1 else []
    return sorted({float(e) for e in edges})


def ranked_pairs(df: DataFrame, by: list[str], score: str = "score", label: str = "label",
                 ranges: int = SCORE_RANGES) -> DataFrame:
    """Per group: positives, negatives, wins (positive above negative) and ties.

    ``wins`` counts (positive, negative) pairs of one group where the
    positive's score is strictly higher; ``ties`` those with equal scores.
    """
    cells = (df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
             .groupBy(*by, score)
             .agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")))
    # The cells are read twice (range edges, then counts); storing them once
    # keeps the upstream joins from running twice.
    cells = materialize(cells)
    edges = _range_edges(cells, score, ranges)
    rng = F.lit(0)
    for e in edges:
        rng = rng + F.when(F.col(score) > F.lit(e), 1).otherwise(0)
    cells = cells.withColumn("rng", rng)
    inner = Window.partitionBy(*by, "rng").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("below", F.coalesce(F.sum("n").over(inner), F.lit(0)))
    per_range = (cells.groupBy(*by, "rng")
                 .agg(F.sum(F.col("p").cast("double") * F.col("below")).alias("wins_in"),
                      F.sum(F.col("p").cast("double") * F.col("n")).alias("ties"),
                      F.sum("p").alias("p"), F.sum("n").alias("n")))
    outer = Window.partitionBy(*by).orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.withColumn("n_below", F.coalesce(F.sum("n").over(outer), F.lit(0)))
    return (per_range.groupBy(*by)
            .agg(F.sum("p").alias("positives"), F.sum("n").alias("negatives"),
                 F.sum(F.col("wins_in") + F.col("p").cast("double") * F.col("n_below")).alias("wins"),
                 F.sum("ties").alias("ties")))


def roc_auc(df: DataFrame, score: str = "score", label: str = "label",
            ranges: int = SCORE_RANGES) -> DataFrame:
    """Exact ROC AUC, ties counting one half; null without both classes.

    One row: positives, negatives, auc.
    """
    r = ranked_pairs(df, [], score, label, ranges)
    return r.select(F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                      F.try_divide((F.col("wins") + F.col("ties") / 2.0).cast("double"),
                                   F.col("positives").cast("double") * F.col("negatives")).alias("auc"))


def within_user_auc(df: DataFrame, user: str = "user_id", score: str = "score", label: str = "label",
                    ranges: int = SCORE_RANGES) -> DataFrame:
    """Share of same-user (positive, negative) pairs with the positive strictly higher; ties lose.

    Pairs are pooled over users.  One row: pairs, auc (null with no pairs).
    """
    r = ranked_pairs(df, [user], score, label, ranges)
    total = r.agg(F.sum(F.col("positives").cast("double") * F.col("negatives")).alias("pairs"),
                  F.sum("wins").alias("wins"))
    return total.select(F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
                        F.try_divide(F.col("wins").cast("double"), F.col("pairs").cast("double")).alias("auc"))


def rmse(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Root mean squared error: one row with rows and rmse (null with no rows)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sqrt(F.avg(F.pow(F.col(score) - F.col(label), 2))).alias("rmse"))
