"""Pair records with the refunds that cancel them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def net_of_refunds(df: DataFrame, charges: Sequence[str], total: str) -> DataFrame:
    """The rows of ``df`` that are left once each refund has cancelled one record, with ``is_refund``.

    A refund has a negative ``total``. It cancels a record with the opposite of all its ``charges`` and otherwise
    equal columns; NULL equals NULL. Turned to the sign of the record, both are the same row. So counting equal rows
    pairs them, in one pass that combines copies before they are shuffled.
    """
    refund = F.coalesce(F.col(total) < 0, F.lit(False))
    turned = df.select(*(F.when(refund, -F.col(c)).otherwise(F.col(c)).alias(c) if c in charges else F.col(c) for c in df.columns), refund.alias("is_refund"))
    counts = turned.groupBy(*df.columns).agg((F.count_if(~F.col("is_refund")) - F.count_if("is_refund")).alias("_left"))
    left = counts.where("_left <> 0").withColumn("is_refund", F.col("_left") < 0)
    rows = left.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.abs("_left").cast("int"))))
    back = (F.when(F.col("is_refund"), -F.col(c)).otherwise(F.col(c)).alias(c) if c in charges else F.col(c) for c in df.columns)
    return rows.select(*back, "is_refund")
