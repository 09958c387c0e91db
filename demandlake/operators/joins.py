"""Joins against small dimension tables, broadcast only behind a checked size bound."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.sources.fs import BoundedMemo, table_state

# A dimension is broadcast only when it has at most this many rows; above it the join shuffles instead.
DEFAULT_BROADCAST_ROWS = 200_000


# Row counts (capped) of checked dimensions, keyed by plan and the state of the files it reads.
_CHECKED: dict[tuple, int] = BoundedMemo()


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` provably holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the bound is exceeded; above
    the bound the planner falls back to a shuffled (sort-merge) join. The result is remembered for the same
    plan over unchanged files.
    """
    key = (df.semanticHash(), max_rows, table_state(df))
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(max_rows + 1).count()
    return F.broadcast(df) if _CHECKED[key] <= max_rows else df


def integer_key(text_col: str) -> F.Column:
    """A text id read as an integer, ignoring surrounding white space; malformed ids become NULL."""
    return F.trim(F.col(text_col)).try_cast("bigint")


def attach_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    columns: Mapping[str, str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``lookup`` on ``df[key] = int(lookup[lookup_key])`` and add ``columns`` (source -> alias).

    Unmatched rows get NULLs; a repeated lookup id repeats the row once per matching lookup row, and an id
    that is not a number matches nothing without raising an error.
    """
    dim = lookup.select(
        integer_key(lookup_key).alias("_lookup_key"), *[F.col(src).alias(dst) for src, dst in columns.items()]
    ).where(F.col("_lookup_key").isNotNull())
    dim = bounded_broadcast(dim, max_broadcast_rows)
    return df.join(dim, df[key] == dim["_lookup_key"], "left").drop("_lookup_key")
