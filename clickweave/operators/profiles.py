"""Interest profiles: latest profile per user, interest tables and audiences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions import profiles as pf
from clickweave.functions.columns import literal_array, literal_map
from clickweave.operators.filters import dedupe_by_key


def latest_profile(profiles: DataFrame, day: int) -> DataFrame:
    """One profile per user: greatest day up to ``day``, then greatest profile text.

    A single aggregate keyed by user; partial aggregation keeps one candidate
    per user and task before the shuffle.
    """
    rows = profiles.where(F.col("day") <= int(day)).select("day", "user_id", "profile")
    return dedupe_by_key(rows, ["user_id"], ["day", "profile"], drop_null="profile").select("day", "user_id", "profile")


def profile_entries(profiles: DataFrame) -> DataFrame:
    """Three rows per profile row: each model's cleaned (id, weight) list."""
    parsed = profiles.select("day", "user_id", pf.parse_profile("profile").alias("p"))
    lists = F.array(*[F.struct(F.lit(m).alias("model"), pf.entries_of(F.col("p"), m).alias("entries"))
                      for m in pf.MODELS])
    return parsed.select("day", "user_id", F.inline(lists))


def interest_table(latest: DataFrame, width: int = 71, model: str = "channel_model") -> DataFrame:
    """Dense weights by raw id (0..width-1) per user, last duplicate winning."""
    rows = pf.with_entries(latest.select("user_id", "profile"), {"e": model})
    return rows.select("user_id", pf.dense_weights(F.col("e"), width).alias("weights"))


def subinterest_table(latest: DataFrame, ids: Sequence[int], model: str = "channel_model_beta") -> DataFrame:
    """Weights over a fixed id subset per user, keeping users with any positive weight."""
    rows = pf.with_entries(latest.select("user_id", "profile"), {"e": model})
    out = rows.select("user_id", pf.subset_weights(F.col("e"), list(ids)).alias("weights"))
    return out.where(F.exists("weights", lambda w: w > 0))


def users_with_any_interest(latest: DataFrame, subset: Sequence[int], model: str = "channel_model") -> DataFrame:
    """Users whose latest profile gives a positive weight to a channel of ``subset``."""
    ids = literal_array(subset)
    rows = pf.with_entries(latest.select("user_id", "profile"), {"e": model})
    return (rows.where(F.exists("e", lambda e: F.array_contains(ids, e["id"]) & (e["weight"] > 0)))
            .select("user_id").distinct())


def tag_affinity_count(latest: DataFrame, tag_ids: DataFrame, model: str = "tag_model") -> DataFrame:
    """Per user, the number of profile tags (repeats counted) found in a tag table; 0 stays.

    Tags are exploded and matched by a join on tag id; the matched count is
    summed back per user and users without matches are kept by a left join.
    """
    users = pf.with_entries(latest.select("user_id", "profile"), {"e": model}).select("user_id", "e")
    tags = users.select("user_id", F.explode("e.id").alias("tag_id"))
    known = tag_ids.select("tag_id").distinct()
    matched = (tags.join(known, "tag_id", "left_semi").groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("matches")))
    return (users.select("user_id").join(matched, "user_id", "left")
            .select("user_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


def interest_audiences(profiles: DataFrame, segments: Sequence[tuple[int, int]],
                       model: str = "channel_model") -> DataFrame:
    """Distinct (segment, channel, user) where a profile's last entry for the channel is positive."""
    pairs = F.arrays_zip(literal_array([s for s, _ in segments]).alias("segment"),
                         literal_array([c for _, c in segments]).cast("array<bigint>").alias("channel_id"))
    rows = pf.with_entries(profiles.select("user_id", "profile"), {"e": model}).select(
        "user_id", "e", F.explode(pairs).alias("s"))
    hit = pf.last_weight(F.col("e"), F.col("s.channel_id").cast("int")) > 0
    return (rows.where(hit).select(F.col("s.segment").alias("segment"), F.col("s.channel_id").alias("channel_id"),
                                   "user_id").distinct())


def multi_hot(entries: F.Column, vocab: dict[int, int], on_unknown: str = "skip") -> F.Column:
    """Sparse block ``array<struct<index, value>>`` of profile weights at vocabulary positions.

    One fold over the entries: the last entry wins for a repeated id, weight
    0 is omitted and the result is sorted by index.  Unknown ids are skipped
    (``skip``), end the list (``stop``) or empty it (``empty``).
    """
    if on_unknown not in ("skip", "stop", "empty"):
        raise ValueError(f"unknown on_unknown {on_unknown!r}")
    lookup = literal_map(vocab)
    block_type = "array<struct<index:int,value:double>>"
    init = F.struct(F.lit(False).alias("stopped"), F.lit(False).alias("unknown"),
                    F.array().cast(block_type).alias("acc"))

    def merge(st, e):
        pos = F.try_element_at(lookup, e["id"]).cast("int")
        known = pos.isNotNull()
        take = known & ~st["stopped"] if on_unknown == "stop" else known
        stopped = st["stopped"] | ~known if on_unknown == "stop" else st["stopped"]
        kept = F.filter(st["acc"], lambda x: x["index"] != pos)
        added = F.concat(kept, F.array(F.struct(pos.alias("index"), e["weight"].cast("double").alias("value"))))
        return F.struct(stopped.alias("stopped"), (st["unknown"] | ~known).alias("unknown"),
                        F.when(take, added).otherwise(st["acc"]).alias("acc"))

    def finish(st):
        block = F.array_sort(F.filter(st["acc"], lambda x: x["value"] != 0))
        if on_unknown == "empty":
            return F.when(st["unknown"], F.array().cast(block_type)).otherwise(block)
        return block

    return F.aggregate(entries, init, merge, finish)


def interests_from_clicks(clicks: DataFrame, item_tags: DataFrame, models: dict[str, tuple[int, ...]]) -> DataFrame:
    """Each reader's share of clicks per tag: ``user_id, model, id, clicks, weight``.

    ``models`` names the tag levels of each list of a profile.  A click counts once
    for every distinct tag of its article; the weights of a reader and model sum to 1.
    Clicks are counted per reader and article before the tags are joined.
    """
    model = F.coalesce(*[F.when(F.col("tag_level").isin(*levels), F.lit(name)) for name, levels in models.items()])
    tags = item_tags.select(F.trim("item_id").try_cast("long").alias("item_id"), model.alias("model"), F.col("tag_id").alias("id"))
    tags = tags.where("item_id is not null and model is not null").distinct()
    read = clicks.groupBy("user_id", "item_id").agg(F.count("*").alias("clicks"))
    counts = read.join(tags, "item_id").groupBy("user_id", "model", "id").agg(F.sum("clicks").alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("user_id", "model"))
    return counts.withColumn("weight", F.col("clicks") / total)


def profile_documents(interests: DataFrame, models: tuple[str, ...] = pf.MODELS) -> DataFrame:
    """One JSON profile per reader from rows of ``user_id, model, id, weight``, entries in ascending order of id."""
    entry = F.struct("id", "weight")
    lists = interests.groupBy("user_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("model") == name, entry))).alias(name) for name in models])
    return lists.select("user_id", F.to_json(F.struct(*models)).alias("profile"))
