"""Calendar and duration expressions on wall-clock (``timestamp_ntz``) columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_second_minutes(start: ColumnOrName, end: ColumnOrName, scale: int = 2) -> Column:
    """Minutes from ``start`` to ``end``, each first cut to whole seconds, rounded half up.

    ``unix_timestamp`` floors each instant to its second before subtracting, so 08:00:00.9 to
    08:00:01.1 is one second, where ``timestampdiff`` would give zero.
    """
    seconds = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.round(seconds / F.lit(60.0), scale)


def month_key(ts: ColumnOrName) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_index(ts: ColumnOrName) -> Column:
    """Months since year zero (year * 12 + month), for month arithmetic."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c)


def month_key_index(key: ColumnOrName) -> Column:
    """Months since year zero of a ``yyyy-MM`` string."""
    c = _col(key)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")


def period_flag(day: ColumnOrName, start: date) -> Column:
    """True when ``day`` is on or after ``start``; the start day itself counts as after."""
    return _col(day) >= F.lit(start)


def day_of_week(day: ColumnOrName) -> Column:
    """ISO day of week: 1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_col(day)) + 5) % 7 + 1).cast("int")


def days_from(day: ColumnOrName, origin: date) -> Column:
    """Signed whole days from ``origin`` to ``day`` (negative before it)."""
    return F.datediff(_col(day), F.lit(origin))
