"""Generic projections and row filters used across the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import whitespace_tokens


def project(df: DataFrame, columns: Mapping[str, str] | Sequence[str], casts: Mapping[str, str] | None = None,
            constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select and rename columns (``{new: old}`` or a list), cast dirty text with ``try_cast``, add constants."""
    pairs = columns.items() if isinstance(columns, Mapping) else [(c, c) for c in columns]
    casts = casts or {}
    out = []
    for new, old in pairs:
        c = F.col(old)
        if new in casts:
            c = c.try_cast(casts[new])
        out.append(c.alias(new))
    out += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*out)


def filter_codes(df: DataFrame, col: str, codes: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``codes`` (exact match)."""
    return df.where(F.col(col).isin(list(codes)))


def all_of(conds: Iterable[Column]) -> Column:
    """Conjunction of conditions (true for none)."""
    out = None
    for c in conds:
        out = c if out is None else out & c
    return out if out is not None else F.lit(True)


def require_complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows without a null in any of ``cols``; NaN is a value and stays."""
    return df.where(all_of(F.col(c).isNotNull() for c in cols))


def require_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all >= 0; a null fails, so nulls and -1 sentinels drop."""
    return df.where(all_of(F.coalesce(F.col(c) >= 0, F.lit(False)) for c in cols))


def any_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with at least one of ``cols`` above 0."""
    return df.where(F.exists(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x > 0))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the named columns by their defaults."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], drop_null: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (an explicit, repeatable choice).

    One aggregate with ``max_by`` keeps one candidate per key and task before
    the shuffle, so a hot key never gathers its rows in one place.
    """
    if drop_null:
        df = df.where(F.col(drop_null).isNotNull())
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order_by))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Case-sensitive counts of white-space-separated tokens; empty tokens are dropped."""
    return df.select(F.explode(whitespace_tokens(col)).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))
