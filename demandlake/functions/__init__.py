"""Column expressions built from Spark's own functions; every one stays inside whole-stage codegen."""

from demandlake.functions.calendar import (
    day_of_week,
    month_index,
    month_key,
    period_flag,
    whole_second_minutes,
)
from demandlake.functions.numeric import pct_change, ratio, safe_mean_ratio

__all__ = [
    "day_of_week",
    "month_index",
    "month_key",
    "pct_change",
    "period_flag",
    "ratio",
    "safe_mean_ratio",
    "whole_second_minutes",
]
