"""Cut readers' actions into visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave import codes
from clickweave.session import materialize


def _start_of_run(start: str, previous_end: Column, gap_minutes: float) -> Column:
    """``start`` where more than the gap lies between it and the end of what came before, else null."""
    pause = F.unix_micros(start) - F.unix_micros(previous_end)
    return F.when(previous_end.isNull() | (pause > int(gap_minutes * 60_000_000)), F.col(start))


def reader_sessions(actions: DataFrame, gap_minutes: float = 30, click: str = codes.CLICK) -> DataFrame:
    """Visits of each reader: first and last action, actions, clicks and distinct articles clicked.

    An action more than ``gap_minutes`` after the reader's previous one starts a
    visit.  Rows without a reader (user 0 or null) belong to nobody and are left out.

    Each clock hour of a reader is cut by itself first, then the pieces are
    put together.  A reader has a few pieces an hour however many actions they
    hold, so an account that never rests is still spread over all tasks.
    """
    hour = Window.partitionBy("user_id", "hour").orderBy("ts")
    events = actions.where(F.col("user_id") != 0).select(
        "user_id", "ts", F.date_trunc("hour", "ts").alias("hour"), (F.col("action") == click).cast("long").alias("click"),
        F.when(F.col("action") == click, F.col("item_id")).alias("article"))
    marked = events.withColumn("begins", _start_of_run("ts", F.lag("ts").over(hour), gap_minutes))
    pieces = marked.withColumn("piece", F.last("begins", ignorenulls=True).over(hour.rowsBetween(Window.unboundedPreceding, 0)))
    cells = materialize(pieces.groupBy("user_id", "piece", "article").agg(
        F.max("ts").alias("ended_at"), F.count("*").alias("actions"), F.sum("click").alias("clicks")), "session-pieces")

    reader = Window.partitionBy("user_id").orderBy("piece")
    totals = cells.groupBy("user_id", "piece").agg(F.max("ended_at").alias("ended_at"), F.sum("actions").alias("actions"), F.sum("clicks").alias("clicks"))
    joined = totals.withColumn("begins", _start_of_run("piece", F.lag("ended_at").over(reader), gap_minutes))
    placed = materialize(joined.withColumn("started_at", F.last("begins", ignorenulls=True).over(reader.rowsBetween(Window.unboundedPreceding, 0)))
                         .drop("begins"), "session-starts")
    visits = placed.groupBy("user_id", "started_at").agg(F.max("ended_at").alias("ended_at"), F.sum("actions").alias("actions"), F.sum("clicks").alias("clicks"))
    articles = (cells.where("article is not null").join(placed.select("user_id", "piece", "started_at"), ["user_id", "piece"])
                .select("user_id", "started_at", "article").distinct().groupBy("user_id", "started_at").agg(F.count("*").alias("articles")))
    return visits.join(articles, ["user_id", "started_at"], "left").select(
        "user_id", "started_at", "ended_at", "actions", "clicks", F.coalesce("articles", F.lit(0)).cast("long").alias("articles"))
