"""Before/after comparison of a daily measure for any grouping key.

The comparison is one conditional aggregate (``avg(CASE WHEN after THEN v END)`` and its mirror) rather
than two filtered aggregates joined back together: one shuffle instead of three, and a key seen in only one
period still gets a row with the other side filled in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.numeric import pct_change


def daily_totals(
    df: DataFrame,
    keys: Sequence[str],
    day: str = "pickup_date",
    flag: str = "is_post_congestion_pricing",
    value: Column | None = None,
    name: str = "daily_trip_count",
) -> DataFrame:
    """One row per (keys, day, flag) with the day's row count, or the sum of ``value`` when given."""
    agg = F.count(F.lit(1)) if value is None else F.coalesce(F.sum(value), F.lit(0.0))
    return df.groupBy(*keys, day, flag).agg(agg.alias(name))


def period_means(
    daily: DataFrame,
    keys: Sequence[str],
    flag: str = "is_post_congestion_pricing",
    value: str = "daily_trip_count",
    mean_name: str = "avg_daily_trips",
    days_name: str = "active_days",
) -> DataFrame:
    """Mean of the daily value per (keys, flag) over the days that have rows, and how many days."""
    return daily.groupBy(*keys, flag).agg(
        F.avg(value).cast("double").alias(mean_name), F.count(F.lit(1)).alias(days_name)
    )


def period_shift(
    daily: DataFrame,
    keys: Sequence[str],
    flag: str = "is_post_congestion_pricing",
    value: str = "daily_trip_count",
    before: str = "avg_daily_trips_before",
    after: str = "avg_daily_trips_after",
    change: str = "pct_change",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per key: mean daily value before and after (0.0 for a period with no days) and the % change.

    The percent change is ``100 * (after - before) / before`` rounded half up to one place, NULL unless
    the before mean is positive; so a before-only key gets -100.0 and an after-only key NULL.
    ``extra`` aggregates are computed beside the means.
    """
    out = daily.groupBy(*keys).agg(
        F.coalesce(F.avg(F.when(~F.col(flag), F.col(value))), F.lit(0.0)).cast("double").alias(before),
        F.coalesce(F.avg(F.when(F.col(flag), F.col(value))), F.lit(0.0)).cast("double").alias(after),
        *extra,
    )
    return out.withColumn(change, pct_change(before, after))


def per_calendar_day_shift(
    df: DataFrame,
    keys: Sequence[str],
    days_before: int,
    days_after: int,
    flag: str = "is_post_congestion_pricing",
    before: str = "avg_daily_trips_before",
    after: str = "avg_daily_trips_after",
    change: str = "pct_change",
) -> DataFrame:
    """Per key: rows per calendar day of each period, counting days without rows as zero."""
    out = df.groupBy(*keys).agg(
        (F.count_if(~F.col(flag)) / F.lit(float(days_before))).alias(before),
        (F.count_if(F.col(flag)) / F.lit(float(days_after))).alias(after),
    )
    return out.withColumn(change, pct_change(before, after))
