"""Numeric expressions that stay NULL-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(before: ColumnOrName, after: ColumnOrName, scale: int = 1, half_even: bool = False) -> Column:
    """``100 * (after - before) / before`` rounded to ``scale`` places; NULL unless ``before > 0``.

    Multiplying by 100 before dividing keeps the rounding identical to the published figures.
    ``half_even`` switches to banker's rounding (6.25 -> 6.2) for figures computed that way.
    """
    b, a = _col(before), _col(after)
    raw = F.try_divide(F.lit(100) * (a - b), b)
    rounded = F.bround(raw, scale) if half_even else F.round(raw, scale)
    return F.when(b > 0, rounded)


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when ``den`` is zero or NULL instead of an ANSI error."""
    return F.try_divide(_col(num).cast("double"), _col(den))


def safe_mean_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Mean of per-row ratios (not a ratio of sums); rows with a zero denominator are skipped."""
    return F.avg(ratio(num, den))


def share_pct(part: ColumnOrName, whole: ColumnOrName, scale: int = 1) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is zero."""
    return F.round(F.try_divide(F.lit(100) * _col(part), _col(whole).cast("double")), scale)
