"""Rewrite the clean trip table into few files of even size, in which trips between the same zones lie together."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import config
from demandlake.sources import fs
from demandlake.sources.lake import ARRIVAL, BY_BATCH_JOB, REPLACING, Lakehouse, clean_month_path, read_clean

#: In a month's folder of rows by batch jobs: these files are as few as their size needs.
COMPACTED = "_COMPACTED"

_ZONE_BITS = 9  # zone ids reach 265


def zone_order(first: str = "pickup_zone_id", second: str = "dropoff_zone_id") -> Column:
    """A place on a curve that keeps trips close that are alike in both zones: the bits of the two ids in turn."""
    bits = [F.shiftleft(F.shiftright(c, b).bitwiseAND(1), 2 * b + more) for b in range(_ZONE_BITS) for more, c in ((1, first), (0, second))]
    return sum(bits[1:], bits[0])


@dataclass(frozen=True)
class CompactedMonth:
    month: str
    trip_count: int
    files_before: int
    files_after: int


def _month_files(spark: SparkSession, lake: Lakehouse) -> dict[str, tuple[int, int, int]]:
    """Per month of the clean table: its data files, their bytes and their rows."""
    files = trip_files(spark, lake).groupBy("pickup_year_month", "file_path", "file_size").count()
    months = files.groupBy("pickup_year_month").agg(F.count(F.lit(1)), F.sum("file_size"), F.sum("count"))
    return {r[0]: tuple(r)[1:] for r in months.collect()}


def trip_files(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The file that each clean trip lies in."""
    read_clean(spark, lake)  # refuses a table that is missing or half replaced
    table = spark.read.schema(config.CLEAN_SCHEMA).format(lake.format).load(lake.clean_path)
    return table.select("pickup_year_month", "pickup_zone_id", "dropoff_zone_id", "_metadata.file_path", "_metadata.file_size")


def _months(spark: SparkSession, lake: Lakehouse) -> list[str]:
    key = "pickup_year_month="
    return [n.removeprefix(key) for n in fs.names(spark, lake.clean_path) if n.startswith(key)]


def _is_compacted(spark: SparkSession, lake: Lakehouse, month: str) -> bool:
    folder = clean_month_path(lake, month)
    loads = [n for n in fs.names(spark, folder) if n.startswith(f"{ARRIVAL}=")]
    return loads == [f"{ARRIVAL}={BY_BATCH_JOB}"] and fs.exists(spark, fs.join(folder, loads[0], COMPACTED))


def _safety_copy(lake: Lakehouse, month: str) -> str:
    return fs.join(lake.root, "_compacting", month)


def _rewriting(lake: Lakehouse, month: str) -> list[str]:
    """Marks that a month carries while its files are replaced from the safety copy: for this job, and for readers."""
    return [fs.join(lake.root, "_compacting", f"rewriting-{month}"), fs.join(lake.clean_path, f"{REPLACING}{month}")]


def _rewrite(spark: SparkSession, lake: Lakehouse, month: str, target_bytes: int) -> None:
    """Write the safety copy of a month in place of its files, in as many files as its size needs."""
    with fs.marked(spark, _rewriting(lake, month)):
        copy = spark.read.format(lake.format).load(_safety_copy(lake, month))
        size = sum(r.file_size for r in copy.select("_metadata.file_path", "_metadata.file_size").distinct().collect())
        order = [zone_order(), F.col("pickup_datetime")]
        rows = copy.repartitionByRange(max(1, math.ceil(size / target_bytes)), *order).sortWithinPartitions(*order)
        folder = clean_month_path(lake, month)
        rows.withColumn(ARRIVAL, F.lit(BY_BATCH_JOB)).write.mode("overwrite").partitionBy(ARRIVAL).format(lake.format).save(folder)
        fs.touch(spark, fs.join(folder, f"{ARRIVAL}={BY_BATCH_JOB}", COMPACTED))


def compact_clean_table(spark: SparkSession, lake: Lakehouse, target_bytes: int = 128 << 20) -> list[CompactedMonth]:
    """Rewrite every month that has more files than its size needs; the rows stay the same.

    Months that were rewritten and not added to since are left alone. The files of a month are replaced only once a
    copy of its rows is complete, so the next run can finish what a stop left half done. No stream may write to the
    table meanwhile.
    """
    for month in _months(spark, lake):
        if all(fs.exists(spark, mark) for mark in _rewriting(lake, month)):
            _rewrite(spark, lake, month, target_bytes)
    before = _month_files(spark, lake)
    for month, (files, size, _) in before.items():
        if files > math.ceil(size / target_bytes) and not _is_compacted(spark, lake, month):
            rows = read_clean(spark, lake).where(F.col("pickup_year_month") == month).drop("pickup_year_month")
            rows.write.mode("overwrite").format(lake.format).save(_safety_copy(lake, month))
            _rewrite(spark, lake, month, target_bytes)
    after = _month_files(spark, lake)
    return [CompactedMonth(m, after[m][2], before[m][0], after[m][0]) for m in sorted(after)]
