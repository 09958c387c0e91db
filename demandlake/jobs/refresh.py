"""Refresh jobs: land, clean (silver) and aggregate (gold), each stage only after the one before succeeded.

Each job uses the caller's session and never stops it. Counts are gathered with ``observe`` during the
writes themselves, so a silver refresh is one pass over the raw rows and each gold table one pass over the
clean table.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demandlake import config
from demandlake.operators import quality
from demandlake.plans import gold
from demandlake.plans.silver import clean, trip_rules
from demandlake.sources import fs
from demandlake.sources.lake import (
    ARRIVAL, BY_BATCH_JOB, REPLACING, Lakehouse, clean_month_path, read_clean, read_gold, streamed_months,
    write_counted, write_months,
)
from demandlake.sources.landing import land_months, landed_counts
from demandlake.sources.trips import MonthFiles, PublishedTrips, TripSource, TripTables, resolve_months, with_multiplicity
from demandlake.sources.zones import read_zone_lookup

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawInputs:
    """Where the delivered data lives: the trips, as tables or monthly files, and the zone lookup."""

    trips: PublishedTrips
    zones_path: str

    @classmethod
    def in_folder(cls, folder: str) -> RawInputs:
        return cls(TripTables.in_folder(folder), fs.join(folder, f"{config.ZONES_TABLE}.parquet"))

    @classmethod
    def month_files(cls, folder: str) -> RawInputs:
        """A folder of published monthly files with the lookup as headered text beside them."""
        return cls(MonthFiles(folder), fs.join(folder, "taxi_zone_lookup.csv"))


def silver_refresh(
    spark: SparkSession, source: TripSource, lake: Lakehouse, months: Sequence[str] | None = None
) -> dict[str, int]:
    """Clean the listed months (default six) and replace the whole clean table, partitioned by month.

    Months not requested this time disappear from the table. Returns raw, clean and rejected counts,
    gathered during the single write pass. Zero raw rows write an empty table and return zeros.
    """
    listed = resolve_months(months)
    raw = source.read(spark, listed)
    raw_obs = Observation()
    observed_raw = raw.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    clean_count = write_months(clean(observed_raw), lake.clean_path, "pickup_year_month", lake.format)
    raw_count = int(raw_obs.get.get("rows", 0) or 0)
    return quality.audit_counts(raw_count, clean_count)


def build_gold_tables(clean_df: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    return {
        "zone_hourly_metrics": gold.build_zone_hourly_metrics(clean_df),
        "demand_shift_by_zone": gold.build_demand_shift_by_zone(clean_df, zones),
        "monthly_cbd_fee_summary": gold.build_monthly_fee_summary(clean_df),
    }


def gold_refresh(
    spark: SparkSession, lake: Lakehouse, zones_path: str | None = None, zones_format: str = "parquet"
) -> dict[str, int]:
    """Rebuild the three aggregate tables from the clean table and the lookup (default: the landed one);
    returns rows written.

    The clean table is read with its declared schema, so an empty table gives three empty tables.
    """
    clean_df = read_clean(spark, lake)
    if zones_path is None:
        zones_path, zones_format = lake.landing.zones_path, lake.format
    zones = read_zone_lookup(spark, zones_path, zones_format)
    tables = build_gold_tables(clean_df, zones)
    # The three tables are independent: write them as concurrent Spark jobs sharing the cluster.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        rows = pool.map(lambda item: write_counted(item[1], lake.gold_path(item[0]), fmt=lake.format), tables.items())
        written = dict(zip(tables, rows))
    counts: dict[str, int] = {}
    for name in tables:
        counts[name] = written[name]
        logger.info("aggregate table %s: %d rows", name, counts[name])
    return counts


def update_gold(spark: SparkSession, lake: Lakehouse, months: Sequence[str]) -> dict[str, int]:
    """Bring the aggregate tables in line after ``months`` of the clean table changed; returns rows written.

    Only these months' trips are read. The rows of the other months are taken from the stored hourly metrics, which
    also hold the trips per zone and day that the before/after comparison needs. If a table is missing, or a stop
    left it half written, all are built anew.
    """
    hourly_path, shift_path, fees_path = (lake.gold_path(t) for t in config.GOLD_TABLES)
    if not all(fs.is_complete(spark, p) for p in (hourly_path, shift_path, fees_path)):
        return gold_refresh(spark, lake)
    month = F.col("pickup_year_month")
    changed = read_clean(spark, lake).where(month.isin(*months))
    staged = Lakehouse(fs.new_run_folder(spark, "changed-months"), lake.format)  # a table can't be read and replaced at once
    for table, build in (("zone_hourly_metrics", gold.build_zone_hourly_metrics), ("monthly_cbd_fee_summary", gold.build_monthly_fee_summary)):
        kept = read_gold(spark, lake, table).where(~month.isin(*months))
        write_counted(kept.unionByName(build(changed)), staged.gold_path(table), fmt=lake.format)
    hourly = read_gold(spark, staged, "zone_hourly_metrics")
    daily = hourly.groupBy("pickup_zone_id", "pickup_date", gold.FLAG).agg(F.sum("trip_count").alias("daily_trip_count"))
    tables = {
        "zone_hourly_metrics": hourly,
        "demand_shift_by_zone": gold.demand_shift_of_days(daily, read_zone_lookup(spark, lake.landing.zones_path, lake.format)),
        "monthly_cbd_fee_summary": read_gold(spark, staged, "monthly_cbd_fee_summary"),
    }
    return {name: write_counted(table, lake.gold_path(name), fmt=lake.format) for name, table in tables.items()}


def full_refresh(
    spark: SparkSession, inputs: RawInputs, lake: Lakehouse, months: Sequence[str] | None = None
) -> dict[str, int]:
    """Land, clean and aggregate the listed months (default six); a failing stage stops the run.

    Safe to re-run after a stop: complete landed months are skipped, incomplete copies are redone, and
    the clean and aggregate tables are rewritten whole. Returns the row count of every table it leaves.
    """
    listed = resolve_months(months)
    land_months(spark, inputs.trips, inputs.zones_path, lake, listed, count_present=False)
    audit = silver_refresh(spark, lake.landing, lake, listed)
    counts = {config.CLEAN_TABLE: audit["clean_count"]}
    counts.update(gold_refresh(spark, lake))
    return counts


def resume_refresh(
    spark: SparkSession, inputs: RawInputs, lake: Lakehouse, months: Sequence[str] | None = None
) -> dict[str, int]:
    """Finish a full refresh that was stopped part way; ends with the same tables as one clean run."""
    return full_refresh(spark, inputs, lake, months)


def replace_month_partitions(
    spark: SparkSession, source: TripSource, lake: Lakehouse, months: Sequence[str], keep_absent: bool = True
) -> dict[str, int]:
    """Re-clean the listed months and replace only their month partitions of the clean table.

    Months absent from the result keep their rows, or lose them without ``keep_absent``; a month outside the table's months is added. The new rows
    also replace those that a stream added to the month. Until all are in place, the table can't be read; after
    a stop, replace the same months again.
    """
    if not months:
        raise ValueError("replace_month_partitions needs at least one month")
    cleaned = clean(source.read(spark, list(months)))
    rows = 0
    with fs.marked(spark, [fs.join(lake.clean_path, f"{REPLACING}{m}") for m in sorted(set(months))]):
        streamed = streamed_months(spark, lake, sorted(set(months))) if keep_absent else sorted(set(months))
        for month in streamed:  # whole folders, with every arrival in them
            one = cleaned.where(F.col("pickup_year_month") == month).drop("pickup_year_month")
            if not keep_absent or not one.isEmpty():
                one = one.withColumn(ARRIVAL, F.lit(BY_BATCH_JOB))
                rows += write_counted(one, clean_month_path(lake, month), [ARRIVAL], fmt=lake.format)
        if set(months) - set(streamed):
            others = cleaned.where(~F.col("pickup_year_month").isin(streamed)) if streamed else cleaned
            rows += write_months(others, lake.clean_path, "pickup_year_month", lake.format, dynamic=True)
    return {"replaced_rows": rows}


def refresh_republished_months(spark: SparkSession, inputs: RawInputs, lake: Lakehouse, months: Sequence[str]) -> dict[str, int]:
    """Replace months whose files were published again, and bring the aggregate tables in line.

    The new files replace the landed ones, and their clean rows those of the months in the clean table. No other
    month's trips are read. After a stop, run it again. Returns the rows of the aggregate tables.
    """
    land_months(spark, inputs.trips, inputs.zones_path, lake, months, count_present=False, again=True)
    replace_month_partitions(spark, lake.landing, lake, sorted(set(months)), keep_absent=False)
    return update_gold(spark, lake, months)


@dataclass(frozen=True)
class MonthState:
    month: str
    action: str  # "added" by this run, or "kept"
    raw_count: int
    clean_count: int


def refresh_new_months(spark: SparkSession, inputs: RawInputs, lake: Lakehouse) -> list[MonthState]:
    """Land, clean and add the months that the lake has not landed yet, then rebuild the aggregate tables.

    The clean table must exist. Months in work carry a marker until the aggregate tables are done, so a run
    after a stop takes them up again. Without new months nothing is written. Reports every landed month.
    """
    in_work = fs.join(lake.root, "_months_in_work")
    new = sorted((inputs.trips.all_months(spark) - lake.landing.all_months(spark)) | set(fs.names(spark, in_work)))
    if new:
        with fs.marked(spark, [fs.join(in_work, m) for m in new]):
            land_months(spark, inputs.trips, inputs.zones_path, lake, new, count_present=False)
            replace_month_partitions(spark, lake.landing, lake, new)
            update_gold(spark, lake, new)
    landed = sorted(lake.landing.all_months(spark))
    raw = landed_counts(spark, lake, landed)
    cleaned = {r["pickup_year_month"]: r["count"] for r in read_clean(spark, lake).groupBy("pickup_year_month").count().collect()}
    return [MonthState(m, "added" if m in new else "kept", raw[m], cleaned.get(m, 0)) for m in landed]


def write_quarantine(
    spark: SparkSession, source: TripSource, lake: Lakehouse, months: Sequence[str] | None = None
) -> int:
    """Write every rejected raw trip, with the rules it broke, to the quarantine partitioned by file month."""
    raw = source.read(spark, resolve_months(months))
    rejects = quality.reject_rows(raw, trip_rules())
    return write_months(rejects, lake.quarantine_path, "source_month", lake.format)


@dataclass(frozen=True)
class RequestOutcome:
    request_id: int
    status: str
    raw_count: int | None
    clean_count: int | None
    rejected_count: int | None


def _publish(spark: SparkSession, built: Lakehouse, lake: Lakehouse) -> None:
    """Replace the clean and aggregate tables of ``lake`` by those of ``built``."""
    write_months(read_clean(spark, built), lake.clean_path, "pickup_year_month", lake.format)
    for table in config.GOLD_TABLES:
        write_counted(read_gold(spark, built, table), lake.gold_path(table), fmt=lake.format)


def _clean_once(spark: SparkSession, inputs: RawInputs, lake: Lakehouse, cleaned: Lakehouse, months: list[str]) -> dict[str, tuple[int, int]]:
    """Land ``months`` and add their clean rows to the table of ``cleaned``; returns each month's raw and clean rows."""
    land_months(spark, inputs.trips, inputs.zones_path, lake, months, count_present=False)
    raw_seen, clean_seen = Observation(), Observation()

    def counts(month: str) -> list[Column]:
        return [F.count_if(F.col(month) == m).alias(m) for m in months]

    rows = clean(lake.landing.read(spark, months).observe(raw_seen, *counts("source_month"))).observe(clean_seen, *counts("pickup_year_month"))
    write_months(rows, cleaned.clean_path, "pickup_year_month", lake.format, dynamic=True)
    return {m: (int(raw_seen.get.get(m) or 0), int(clean_seen.get.get(m) or 0)) for m in months}


def refresh_by_request(
    spark: SparkSession, inputs: RawInputs, lake: Lakehouse, requests: DataFrame
) -> list[RequestOutcome]:
    """Serve each queued request (by ``requested_at`` then ``request_id``) with its own month list.

    The result is that of a full refresh per request, but every month is landed and cleaned only once, for the first
    request that lists it. A request whose months can't all be cleaned is recorded as failed and the queue goes on.
    At the end the tables of the last successful request replace those of ``lake``, which stay as they were if none
    succeeded. If the aggregate tables of that request can't be built, it has failed too, and the one before it counts.
    The request queue is a small control table, so it is read to the driver to sequence the runs.
    """
    queue = requests.select("request_id", "requested_at", "months").orderBy("requested_at", "request_id").collect()
    cleaned = Lakehouse(fs.new_run_folder(spark, "requests"), lake.format)
    write_months(spark.createDataFrame([], config.CLEAN_SCHEMA), cleaned.clean_path, "pickup_year_month", lake.format)
    counts: dict[str, tuple[int, int]] = {}
    outcomes: list[RequestOutcome] = []
    for req in queue:
        listed = resolve_months(req.months)
        try:
            if new := [m for m in dict.fromkeys(listed) if m not in counts]:
                counts |= _clean_once(spark, inputs, lake, cleaned, new)
        except Exception as err:  # whatever stopped this request must not stop the next
            outcomes.append(_failed(req.request_id, err))
            continue
        raw_count, clean_count = (sum(counts[m][i] for m in listed) for i in range(2))
        outcomes.append(RequestOutcome(req.request_id, "ok", raw_count, clean_count, raw_count - clean_count))
    for at in reversed([i for i, o in enumerate(outcomes) if o.status == "ok"]):
        built, listed = Lakehouse(fs.new_run_folder(spark, "last-request"), lake.format), Counter(resolve_months(queue[at].months))
        try:
            month = F.col("pickup_year_month")
            rows = with_multiplicity(read_clean(spark, cleaned).where(month.isin(*listed)), listed, "pickup_year_month")
            write_months(rows, built.clean_path, "pickup_year_month", lake.format)
            gold_refresh(spark, built, lake.landing.zones_path, lake.format)
        except Exception as err:
            outcomes[at] = _failed(queue[at].request_id, err)
            continue
        _publish(spark, built, lake)
        break
    return outcomes


def _failed(request_id: int, err: Exception) -> RequestOutcome:
    logger.warning("request %s failed: %s", request_id, err)
    return RequestOutcome(request_id, "failed", None, None, None)
