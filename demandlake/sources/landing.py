"""Landing: copy requested monthly files and the zone lookup, unchanged, into the landing area.

Each copy is a Spark write of the source rows (columns, order and types untouched, repeats included).
A month whose folder already carries its landing marker is skipped; a folder without it (a stopped copy)
is rewritten. The lookup lands before any month.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from demandlake.sources import fs
from demandlake.sources.lake import Lakehouse, folders_side_by_side, write_counted
from demandlake.sources.trips import LANDED_MARKER, MONTH_FOLDER_KEY, MissingMonthError, PublishedTrips, resolve_months
from demandlake.sources.zones import read_zone_lookup

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandedMonth:
    position: int
    month: str
    action: str  # "landed" when this run copied it, "present" when a complete copy already existed
    row_count: int


def land_zone_lookup(spark: SparkSession, zones_path: str, lake: Lakehouse) -> str:
    """Copy the lookup into the landing area unless a complete copy is there; returns its path."""
    dest = lake.landing.zones_path
    if not fs.is_complete(spark, dest):
        rows = write_counted(read_zone_lookup(spark, zones_path), dest, fmt=lake.format)
        logger.info("landed zone lookup: %d rows", rows)
    return dest


def _owners(spark: SparkSession, trips: PublishedTrips, months: Sequence[str]) -> dict[str, list[PublishedTrips]]:
    """For each requested month, the sources of one layout each that hold rows of it."""
    owners: dict[str, list[PublishedTrips]] = {}
    for part in trips.layouts(spark, months):
        held = part.all_months(spark)
        for month in months:
            if month in held:
                owners.setdefault(month, []).append(part)
    return owners


def landed_counts(spark: SparkSession, lake: Lakehouse, months: list[str]) -> dict[str, int]:
    """Row counts of complete landed copies, read in one job."""
    paths = [p for m in months for p in lake.landing.month_paths(spark, m)]
    if not paths:
        return {}
    counts = spark.read.format(lake.format).load(paths).groupBy("source_month").count().collect()
    found = {r["source_month"]: int(r["count"]) for r in counts}
    return {m: found.get(m, 0) for m in months}


def _copy_months(spark: SparkSession, part: PublishedTrips, copy: int, months: list[str], lake: Lakehouse) -> dict[str, int]:
    """Copy the listed months of one layout in a single job, one folder per month.

    The rows keep every column, in order and type; a copy of ``source_month`` only names the folder.
    Dynamic partition overwrite replaces just these months' folders (a stopped earlier copy included).
    Row counts per month are observed during the write.
    """
    obs = Observation()
    per_month = [F.count_if(F.col("source_month") == m).alias(f"rows_{i}") for i, m in enumerate(months)]
    rows = part.rows(spark, months)
    (
        rows.withColumn(MONTH_FOLDER_KEY, F.col("source_month"))
        .observe(obs, *per_month)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_FOLDER_KEY)
        .format(lake.format)
        .save(lake.landing.copies_root(copy))
    )
    return {m: int(obs.get.get(f"rows_{i}", 0) or 0) for i, m in enumerate(months)}


def land_months(
    spark: SparkSession,
    trips: PublishedTrips,
    zones_path: str,
    lake: Lakehouse,
    months: Sequence[str] | None = None,
    count_present: bool = True,
    again: bool = False,
) -> list[LandedMonth]:
    """Land the lookup, then each listed month (repeats included), reported in request order.

    Missing months are copied with one job per file layout (these jobs run concurrently), so a
    table holding many months is read once. A month with no source file fails the job; the copies of the
    months listed before it are made first and stay in place. With ``count_present=False`` the months
    already landed are reported without reading their row counts (saving a job when only landing matters).
    ``again`` lands all listed months anew, whether or not they are there.
    """
    listed = resolve_months(months)
    land_zone_lookup(spark, zones_path, lake)
    landing = lake.landing
    complete = {m for m in dict.fromkeys(listed) if not again and landing.is_landed(spark, m)}
    to_copy = [m for m in dict.fromkeys(listed) if m not in complete]
    owners = _owners(spark, trips, to_copy) if to_copy else {}
    missing = next((m for m in listed if m not in complete and m not in owners), None)
    if missing is not None:
        to_copy = to_copy[: to_copy.index(missing)]

    by_part: dict[tuple[PublishedTrips, int], list[str]] = {}
    for m in to_copy:
        for copy, part in enumerate(owners[m], start=1):
            by_part.setdefault((part, copy), []).append(m)
    copied = dict.fromkeys(to_copy, 0)
    with folders_side_by_side(spark), ThreadPoolExecutor(max_workers=max(1, len(by_part))) as pool:
        for counts in pool.map(lambda item: _copy_months(spark, *item[0], item[1], lake), by_part.items()):
            for m, rows in counts.items():
                copied[m] += rows
    for m in to_copy if again else ():  # fewer layouts may hold the month now than when it landed before
        for stale in landing.month_paths(spark, m)[len(owners[m]) :]:
            spark.read.format(lake.format).load(stale).limit(0).write.mode("overwrite").format(lake.format).save(stale)
    for m in to_copy:  # only now is every table's part of the month in place
        fs.touch(spark, fs.join(landing.month_path(m), LANDED_MARKER))
        logger.info("landed %s: %d rows", m, copied[m])
    if missing is not None:
        raise MissingMonthError(f"no monthly trip file for {missing}")

    present = landed_counts(spark, lake, sorted(complete)) if count_present else {}
    report: list[LandedMonth] = []
    seen: set[str] = set()
    for position, month in enumerate(listed, start=1):
        if month in copied and month not in seen:
            report.append(LandedMonth(position, month, "landed", copied[month]))
        else:
            report.append(LandedMonth(position, month, "present", copied.get(month, present.get(month, 0))))
        seen.add(month)
    return report
