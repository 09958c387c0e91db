"""Ordered reports: top-k with stable tie-breaks, and ranks within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order: add tie-breaks) numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own k best, then one merge),
    so only ``k`` rows per task ever move; the numbering window then runs over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), *df.columns)


def number_small(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row 1..n under ``order``.

    Meant for results bounded by a dimension (boroughs, months); the numbering runs in one task.
    """
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), *df.columns)


def first_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
