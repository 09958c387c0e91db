"""The refresh jobs as queries over a folder of delivered tables.

Each call works in a new lakehouse folder under the cluster's shared ``spark.checkpoint.dir`` and returns
what the job reports (or the table it wrote, read back) as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandlake import config
from demandlake.jobs import compact, refresh, summaries
from demandlake.operators.refunds import net_of_refunds
from demandlake.plans import report
from demandlake.plans.silver import clean, clean_trips_of
from demandlake.sources import fs
from demandlake.sources.lake import Lakehouse, read_gold, read_quarantine, write_counted
from demandlake.sources.landing import land_months as land
from demandlake.sources.trips import TripTables
from demandlake.sources.zones import read_zone_lookup

TABLE_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
AUDIT = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("raw_count", "clean_count", "rejected_count")]
)


def new_lake(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse(fs.new_run_folder(spark, purpose))


def table_counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], TABLE_COUNTS)


def month_states_frame(spark: SparkSession, states: Sequence[refresh.MonthState]) -> DataFrame:
    rows = [(s.month, s.action, s.raw_count, s.clean_count) for s in states]
    return spark.createDataFrame(rows, "month string, action string, raw_count bigint, clean_count bigint")


def compacted_frame(spark: SparkSession, months: Sequence[compact.CompactedMonth]) -> DataFrame:
    rows = [(m.month, m.trip_count, m.files_before, m.files_after) for m in months]
    return spark.createDataFrame(rows, "pickup_year_month string, trip_count bigint, files_before bigint, files_after bigint")


def land_months(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Land the requested months and the lookup; one row per listed month: position, action, rows."""
    inputs = refresh.RawInputs.in_folder(data_dir)
    report = land(spark, inputs.trips, inputs.zones_path, new_lake(spark, "land"), months)
    schema = "position int, month string, action string, row_count bigint"
    return spark.createDataFrame([(r.position, r.month, r.action, r.row_count) for r in report], schema)


def silver_refresh(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Clean the requested months from both layouts into a new partitioned clean table; report counts."""
    audit = refresh.silver_refresh(spark, TripTables.in_folder(data_dir), new_lake(spark, "silver"), months)
    return spark.createDataFrame([(audit["raw_count"], audit["clean_count"], audit["rejected_count"])], AUDIT)


def full_refresh(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Land, clean and aggregate the requested months; one row per table left, with its row count."""
    inputs = refresh.RawInputs.in_folder(data_dir)
    return table_counts_frame(spark, refresh.full_refresh(spark, inputs, new_lake(spark, "full"), months))


def refresh_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every queued refresh request in order; one row per request with its status and counts."""
    inputs = refresh.RawInputs.in_folder(data_dir)
    requests = spark.read.parquet(fs.join(data_dir, f"{config.REQUESTS_TABLE}.parquet"))
    outcomes = refresh.refresh_by_request(spark, inputs, new_lake(spark, "requests"), requests)
    schema = "request_id bigint, status string, raw_count bigint, clean_count bigint, rejected_count bigint"
    rows = [(o.request_id, o.status, o.raw_count, o.clean_count, o.rejected_count) for o in outcomes]
    return spark.createDataFrame(rows, schema)


def quarantine_rejects(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Write every rejected raw trip to a quarantine table partitioned by file month and read it back."""
    lake = new_lake(spark, "quarantine")
    refresh.write_quarantine(spark, TripTables.in_folder(data_dir), lake, months)
    out = read_quarantine(spark, lake)
    return out.select(*config.RAW_SCHEMA.fieldNames(), "failed_rules")


def net_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of all months and tables without those refunded later; refunds of no known trip are written to a
    table for review."""
    lake = new_lake(spark, "net")
    tables = TripTables(tuple(fs.join(data_dir, f"{t}.parquet") for t in (*config.TRIP_TABLES, config.PRIOR_TRIPS_TABLE)))
    raw = tables.read(spark, sorted(tables.all_months(spark)), check=False)
    write_counted(net_of_refunds(raw, config.CHARGES, "total_amount"), lake.net_path, ["is_refund"])
    return clean(spark.read.schema(config.RAW_SCHEMA).parquet(lake.net_path))


def fare_quartiles_by_month_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare quartiles per zone for every span of consecutive months, from stored monthly summaries."""
    path = fs.join(new_lake(spark, "fares").root, "fare_summaries")
    summaries.write_fare_summaries(clean_trips_of(spark, data_dir), path)
    months = config.DEFAULT_MONTHS
    return summaries.fare_quartiles(spark, path, [(first, last) for i, first in enumerate(months) for last in months[i:]])


def built_lake(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> Lakehouse:
    """A new lake with the clean and aggregate tables of the requested months."""
    inputs, lake = refresh.RawInputs.in_folder(data_dir), new_lake(spark, "report")
    refresh.silver_refresh(spark, inputs.trips, lake, months)
    refresh.gold_refresh(spark, lake, inputs.zones_path)
    return lake


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report figures at once, from the stored demand-shift and fee tables."""
    lake = built_lake(spark, data_dir)
    return report.dashboard_report_of(read_gold(spark, lake, "demand_shift_by_zone"), read_gold(spark, lake, "monthly_cbd_fee_summary"))


def borough_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, revenue and fare per mile by borough with subtotals, from the stored zone-hour table."""
    hourly = read_gold(spark, built_lake(spark, data_dir), "zone_hourly_metrics")
    return report.borough_month_report_of(hourly, read_zone_lookup(spark, refresh.RawInputs.in_folder(data_dir).zones_path))
