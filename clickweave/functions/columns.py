"""Scalar column rules: age bands, hour and calendar keys, JSON fields, exposures.

All rules are expressions over built-in functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave import codes

_INTEGER_TEXT = r"^-?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age_band(age: Column | str, bands=codes.AGE_BANDS) -> Column:
    """Inclusive age band label, ``''`` outside every band, null for a null age."""
    a = _c(age)
    expr = None
    for label, lo, hi in bands:
        expr = (F.when(a.between(lo, hi), F.lit(label)) if expr is None
                else expr.when(a.between(lo, hi), F.lit(label)))
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("")))


def hour_of_key(hour_key: Column | str) -> Column:
    """Hour of a ``yyyyMMddHH`` key: the characters after the eighth, -1 if there are none."""
    text = _c(hour_key).cast("string")
    return (F.when(F.length(text) > 8, F.substring(text, 9, 64).try_cast("int"))
            .otherwise(F.lit(-1)))


def day_of_hour_key(hour_key: Column | str) -> Column:
    """The ``yyyyMMdd`` day of a ``yyyyMMddHH`` key."""
    return F.floor(_c(hour_key) / 100).cast("long")


def weekday(day: Column | str | int) -> Column:
    """Day of week of a ``yyyyMMdd`` key, Sunday 0 to Saturday 6; null if not a real date."""
    d = F.lit(str(day)) if isinstance(day, int) else _c(day).cast("string")
    date = F.try_to_timestamp(d, F.lit("yyyyMMdd")).cast("date")
    return (F.dayofweek(date) - 1).cast("int")


def is_weekend(day: Column | str | int) -> Column:
    """1 for Saturday or Sunday, 0 otherwise; null if not a real date."""
    w = weekday(day)
    return F.when(w.isNull(), F.lit(None).cast("int")).when(w.isin(0, 6), 1).otherwise(0)


def json_field(json: Column | str, key: str, default: str | None = "-1") -> Column:
    """A top-level JSON field as text (quoted values unquoted); ``default`` if absent or malformed."""
    value = F.get_json_object(_c(json), f"$.{key}")
    return value if default is None else F.coalesce(value, F.lit(default))


def json_integer(json: Column | str, key: str) -> Column:
    """A top-level JSON field that is an integer, bare or quoted; null otherwise."""
    text = F.get_json_object(_c(json), f"$.{key}")
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))


def valid_exposure(platform: Column | str, ext_info: Column | str,
                   ios: str = "IOS", key: str = "behavior_type") -> Column:
    """Whether an exposure counts.

    The JSON behaviour type must be an integer (bare or quoted): above 0 on
    the ``IOS`` platform (exact case), exactly 0 on any other platform, null
    included.  A missing, fractional or non-numeric value, or malformed or
    null JSON, makes the exposure invalid.
    """
    behaviour = json_integer(ext_info, key)
    on_ios = _c(platform).eqNullSafe(F.lit(ios))
    return F.coalesce(F.when(on_ios, behaviour > 0).otherwise(behaviour == 0), F.lit(False))


def split_tags(col: Column | str, sep: str = "|") -> Column:
    """Distinct non-empty tokens of a delimited string."""
    import re
    parts = F.split(_c(col), re.escape(sep))
    return F.array_distinct(F.filter(parts, lambda t: F.length(F.trim(t)) > 0))


def whitespace_tokens(col: Column | str) -> Column:
    """Tokens of a string split at runs of white space, empty tokens dropped."""
    return F.filter(F.split(_c(col), r"\s+"), lambda t: F.length(t) > 0)


def vector_element(vec: Column | str, i: int) -> Column:
    """One coordinate of an ML vector, 0.0 where it is not stored."""
    from pyspark.ml.functions import vector_to_array
    return F.coalesce(F.try_element_at(vector_to_array(_c(vec)), F.lit(i + 1)), F.lit(0.0))


def array_element(arr: Column | str, i: int) -> Column:
    """Position ``i`` (from 0) of a numeric array as a double, 0.0 if null or too short."""
    return F.coalesce(F.try_element_at(_c(arr), F.lit(i + 1)).cast("double"), F.lit(0.0))


def unit_hash(keys: Iterable[Column | str], salt: str | Column, seed: int = 0) -> Column:
    """A repeatable uniform number in [0, 1) from a row key, a salt and a seed.

    Uses Spark's 64-bit xxHash of the key columns, so the outcome depends only
    on the key values and never on partitioning or execution order.  Each
    sampling stage passes its own salt so successive samples are independent.
    """
    salt_col = salt if isinstance(salt, Column) else F.lit(salt)
    h = F.xxhash64(salt_col, F.lit(int(seed)), *[_c(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53))


def in_values(col: Column | str, values: Iterable) -> Column:
    """Membership in a literal list."""
    return _c(col).isin(list(values))


def literal_map(mapping: dict[int, int]) -> Column:
    """An integer → integer literal map, built as one expression (cheap to plan however large)."""
    if not mapping:
        return F.expr("map()").cast("map<int,int>")
    body = ", ".join(f"{int(k)}, {int(v)}" for k, v in sorted(mapping.items()))
    return F.expr(f"map({body})")


def literal_array(values: Iterable[int]) -> Column:
    """An integer literal array, built as one expression."""
    vals = [int(v) for v in values]
    return F.expr(f"array({', '.join(str(v) for v in vals)})") if vals else F.array().cast("array<int>")
