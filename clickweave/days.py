"""Day, hour and month keys.

Keys are integers at the table edges (``yyyyMMdd`` days, ``yyyyMMddHH`` hours,
``yyyyMM`` months).  Window arithmetic on the run day happens once, on the
Spark driver, and becomes literal predicates on the partition columns, so
Parquet row-group and partition pruning see plain constants.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date(day: int) -> _dt.date:
    """The calendar date of a ``yyyyMMdd`` key."""
    return _dt.datetime.strptime(str(int(day)), "%Y%m%d").date()


def to_day(date: _dt.date) -> int:
    """The ``yyyyMMdd`` key of a date."""
    return date.year * 10000 + date.month * 100 + date.day


def shift(day: int, days: int) -> int:
    """The day key ``days`` calendar days after ``day`` (negative goes back)."""
    return to_day(to_date(day) + _dt.timedelta(days=days))


def days_back(day: int, offsets: Iterable[int]) -> list[int]:
    """Day keys at whole-day offsets before ``day``; offset -1 is the next day."""
    return sorted({shift(day, -int(o)) for o in offsets})


# Named offset presets for daily tables.
DAY_PRESETS = {
    "next_day": (-1,),
    "previous_3": (1, 2, 3),
    "look_back_8": tuple(range(0, 8)),
    "week": tuple(range(0, 7)),
    "previous_30": tuple(range(1, 31)),
    "month_31": tuple(range(0, 31)),
}


def hour_range(day: int) -> tuple[int, int]:
    """First and last hour keys (00 and 23) of a day."""
    return int(day) * 100, int(day) * 100 + 23


def hours_of(day: int) -> list[int]:
    """The 24 hour keys of a day."""
    first, _ = hour_range(day)
    return [first + h for h in range(24)]


def month_of_snapshot(day: int, lag_days: int = 10) -> int:
    """Month key of the user snapshot that applies to ``day``.

    The snapshot is the month of (day minus ``lag_days``) minus one month, so
    the first ten days of a month still use the month before last.
    """
    d = to_date(day) - _dt.timedelta(days=lag_days)
    year, month = d.year, d.month - 1
    if month == 0:
        year, month = year - 1, 12
    return year * 100 + month


def in_days(col: Column | str, days: Iterable[int]) -> Column:
    """Literal predicate: a day column equals one of ``days``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin([int(d) for d in days])


def in_hours_of_days(col: Column | str, days: Iterable[int]) -> Column:
    """Literal predicate: an hour-key column lies in the 24 hours of one of ``days``.

    Contiguous days collapse to one range, so the scan gets a few ``between``
    bounds rather than hundreds of literals.
    """
    c = F.col(col) if isinstance(col, str) else col
    ordered = sorted({int(d) for d in days})
    ranges: list[tuple[int, int]] = []
    for d in ordered:
        first, last = hour_range(d)
        if ranges and shift(ranges[-1][1] // 100, 1) == d:
            ranges[-1] = (ranges[-1][0], last)
        else:
            ranges.append((first, last))
    pred = None
    for lo, hi in ranges:
        p = c.between(lo, hi)
        pred = p if pred is None else (pred | p)
    return pred if pred is not None else F.lit(False)


def is_real_day(day: int) -> bool:
    """Whether a ``yyyyMMdd`` key names a real calendar date."""
    try:
        to_date(day)
    except ValueError:
        return False
    return len(str(int(day))) == 8
