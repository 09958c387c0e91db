"""Compare a Spark result with a DuckDB result as bags of rows, with a tolerance on floating values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

FLOAT_PLACES = 6


def _norm(v, places: int | None = None):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return (round(v, places) if places is not None else v) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    rounded = (_norm(x, FLOAT_PLACES) if isinstance(x, float) else x for x in row)
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in rounded)


def normalise(rows) -> list[tuple]:
    """Rows as comparable tuples, sorted on values rounded to FLOAT_PLACES (raw values are kept)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, duck_columns, rel: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(duck_columns), (spark_df.columns, duck_columns)
    left, right = normalise(spark_df.collect()), normalise(duck_rows)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
