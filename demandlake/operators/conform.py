"""Align frames of drifting layouts to one declared schema, and union them by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema`` in a single ``select``.

    Column names are matched without regard to case, after applying ``renames`` (also matched without
    regard to case). A column already of the target type is passed through untouched; a differing type is
    converted with ``try_cast`` (integers widen, whole-number doubles become integers, values that do not
    fit become NULL rather than failing the job). A target column the input lacks becomes a typed NULL,
    never zero. Extra input columns are dropped.
    """
    lowered_renames = {src.lower(): dst for src, dst in (renames or {}).items()}
    by_target: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        target = lowered_renames.get(field.name.lower(), field.name).lower()
        by_target.setdefault(target, field)

    projection: list[Column] = []
    for field in schema.fields:
        found = by_target.get(field.name.lower())
        if found is None:
            expr = F.lit(None).cast(field.dataType)
        elif found.dataType == field.dataType:
            expr = F.col(f"`{found.name}`")
        else:
            expr = F.col(f"`{found.name}`").try_cast(field.dataType)
        projection.append(expr.alias(field.name))
    return df.select(*projection)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; frames must already share a schema (see :func:`conform`)."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
