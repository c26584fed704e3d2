"""Compare recommender strategies by the click rates of their readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave import codes
from clickweave.functions.columns import whitespace_tokens


def _scatter(clicks: Column, exposures: Column, cc: Column, ce: Column, ee: Column, kind: str) -> Column:
    """Summed squares of (clicks - rate x exposures) over readers, times the squared exposures; null if it overflows."""
    c, e, cc, ce, ee = (x.cast(kind) for x in (clicks, exposures, cc, ce, ee))
    product = lambda *x: x[0] if len(x) == 1 else F.try_multiply(product(*x[:-1]), x[-1]).cast(kind)
    return F.try_add(F.try_subtract(product(e, e, cc), product(c, e, ce, F.lit(2).cast(kind))), product(c, c, ee))


def strategy_rates(actions: DataFrame, click: str = codes.CLICK, exposure: str = codes.RATE_EXPOSURE) -> DataFrame:
    """Click rate of every strategy token, with a standard error that takes readers as the independent units.

    A row counts once for each distinct token of its ``strategy_id``.  Counts are
    summed per token and reader first; the error then needs only sums over
    readers, so no token's readers are ever brought together.  The sums are whole
    numbers and are combined exactly where they fit 38 digits.
    """
    rows = actions.where(F.col("action").isin(click, exposure)).select(
        "user_id", "action", F.explode(F.array_distinct(whitespace_tokens("strategy_id"))).alias("token"))
    readers = rows.groupBy("token", "user_id").agg(
        F.count_if(F.col("action") == click).alias("c"), F.count_if(F.col("action") == exposure).alias("e"))
    sums = readers.groupBy("token").agg(
        F.count("*").alias("readers"), F.sum("c").alias("clicks"), F.sum("e").alias("exposures"),
        *[F.sum((F.col(a) * F.col(b)).cast("decimal(38,0)")).alias(a + b) for a, b in ("cc", "ce", "ee")])
    sums = sums.where("clicks > 0 and exposures > 0")
    cells = [F.col(x) for x in ("clicks", "exposures", "cc", "ce", "ee")]
    scatter = F.coalesce(_scatter(*cells, "decimal(38,0)").cast("double"), F.greatest(_scatter(*cells, "double"), F.lit(0.0)))
    n = F.col("readers")
    error = F.sqrt(n / (n - 1) * scatter) / F.pow("exposures", F.lit(2))
    return sums.select("token", "readers", "clicks", "exposures", (F.col("clicks") / F.col("exposures")).alias("rate"),
                       F.when(n > 1, error).alias("std_error"))
