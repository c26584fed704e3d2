"""Interest-profile parsing: JSON lists of ``{id, weight}`` entries.

A profile is a JSON object with three lists: ``channel_model`` (channels),
``channel_model_beta`` (sub-channels) and ``tag_model`` (keyword tags).  Ids
are read as numbers and truncated toward zero; weights must be numbers.  A
list holding any entry without a numeric id or weight is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODELS = ("channel_model", "channel_model_beta", "tag_model")

_ENTRY = T.StructType([T.StructField("id", T.DoubleType()), T.StructField("weight", T.DoubleType())])
PROFILE_SCHEMA = T.StructType([T.StructField(m, T.ArrayType(_ENTRY)) for m in MODELS])
ENTRIES_TYPE = T.ArrayType(T.StructType([T.StructField("id", T.IntegerType()),
                                         T.StructField("weight", T.DoubleType())]))


def parse_profile(profile: Column | str) -> Column:
    """The profile JSON as a struct of three raw entry lists; null unless the text is valid JSON.

    The syntax check matters: on truncated text ``from_json`` alone would keep
    the lists that were complete before the break.
    """
    c = F.col(profile) if isinstance(profile, str) else profile
    return F.when(F.json_object_keys(c).isNotNull(), F.from_json(c, PROFILE_SCHEMA))


def entries_of(parsed: Column, model: str) -> Column:
    """The cleaned ``(id:int, weight:double)`` list of one model from a parsed profile."""
    raw = parsed.getField(model)
    good = F.forall(raw, lambda e: e["id"].isNotNull() & e["weight"].isNotNull()
                    & e["id"].try_cast("int").isNotNull())
    cleaned = F.transform(raw, lambda e: F.struct(e["id"].try_cast("int").alias("id"),
                                                  e["weight"].alias("weight"))).cast(ENTRIES_TYPE)
    empty = F.array().cast(ENTRIES_TYPE)
    return F.when(raw.isNotNull() & good, cleaned).otherwise(empty)


def profile_entries(profile: Column | str, model: str) -> Column:
    """The cleaned entry list of one model straight from the profile text."""
    return entries_of(parse_profile(profile), model)


def with_entries(df: DataFrame, models: dict[str, str], profile: str = "profile") -> DataFrame:
    """Add cleaned entry lists (alias → model) parsing each profile once.

    The parsed struct is its own projection and each list another, so the
    JSON parse is never copied into the per-element lambdas that consume
    the lists.
    """
    parsed = df.select("*", parse_profile(profile).alias("_parsed"))
    return parsed.select(*df.columns, *[entries_of(F.col("_parsed"), m).alias(a) for a, m in models.items()])


def last_weight(entries: Column, channel_id: int | Column) -> Column:
    """Weight of the last entry with ``channel_id``, null if there is none (one pass over the list)."""
    cid = channel_id if isinstance(channel_id, Column) else F.lit(int(channel_id))
    return F.aggregate(entries, F.lit(None).cast("double"),
                       lambda acc, e: F.when(e["id"] == cid, e["weight"]).otherwise(acc))


def dense_weights(entries: Column, width: int) -> Column:
    """Dense weights by raw id: position i holds the last weight of id i, else 0.0.

    One fold over the entries; ids outside 0..width-1 are skipped.
    """
    zeros = F.array_repeat(F.lit(0.0), width)
    return F.aggregate(entries, zeros, lambda acc, e: F.when(
        e["id"].between(0, width - 1),
        F.transform(acc, lambda x, i: F.when(i == e["id"], e["weight"]).otherwise(x))).otherwise(acc))


def subset_weights(entries: Column, ids: list[int]) -> Column:
    """Weights at a fixed list of ids: position j holds the last weight of ids[j], else 0.0."""
    from clickweave.functions.columns import literal_array
    id_list = literal_array(ids)
    zeros = F.array_repeat(F.lit(0.0), len(ids))
    return F.aggregate(entries, zeros, lambda acc, e: F.transform(
        acc, lambda x, j: F.when(F.element_at(id_list, j + 1) == e["id"], e["weight"]).otherwise(x)))
