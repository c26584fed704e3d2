"""Match clicks to the exposures that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave import codes

EXPOSURES = (codes.RATE_EXPOSURE, codes.LABEL_EXPOSURE)


def attribute_clicks(actions: DataFrame, click: str = codes.CLICK, exposures: tuple[str, ...] = EXPOSURES) -> DataFrame:
    """Every click with the reader's latest exposure of the same article at or before it.

    Clicks and exposures of a reader and article are sorted by time together
    and the latest exposure is carried forward, so no click is ever paired with all
    exposures.  As the article is part of the key, a very active reader is spread over all tasks.
    Repeated exposures are dropped before the shuffle.  Anonymous readers (user 0 or null)
    and rows without an article match nothing; they skip the shuffle.
    """
    known = F.coalesce((F.col("user_id") != 0) & F.col("item_id").isNotNull(), F.lit(False))
    clicks = actions.where(F.col("action") == click).select("user_id", "item_id", F.col("ts").alias("clicked_at"))
    shown = (actions.where(F.col("action").isin(*exposures) & known)
             .select("user_id", "item_id", F.col("ts").alias("exposed_at")).distinct())
    events = clicks.where(known).withColumn("at", F.col("clicked_at")).unionByName(
        shown.withColumn("at", F.col("exposed_at")), allowMissingColumns=True)
    # a range frame ends with all rows of the same moment, exposures among them
    so_far = Window.partitionBy("user_id", "item_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("exposed_at", F.max("exposed_at").over(so_far)).where("clicked_at is not null").drop("at")
    wait = (F.unix_micros("clicked_at") - F.unix_micros("exposed_at")) / 1e6
    return matched.unionByName(clicks.where(~known), allowMissingColumns=True).select(
        "user_id", "item_id", "clicked_at", "exposed_at", wait.alias("wait_seconds"))
