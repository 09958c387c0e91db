"""The streaming jobs as queries over a folder of delivered tables.

Each call streams the delivered trip tables into a new lakehouse folder under the shared
``spark.checkpoint.dir`` until it has caught up, then returns the maintained table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlake import config
from demandlake.plans import gold
from demandlake.sources import fs
from demandlake.sources.lake import Lakehouse, read_clean
from demandlake.streaming import trips
from demandlake.streaming.trips import ArrivingFiles


HOURLY_MEASURES = ["trip_count", "total_revenue", "avg_fare_per_mile", "avg_trip_distance", "avg_duration_minutes"]


def _lake(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse(fs.new_run_folder(spark, purpose))


def _files(data_dir: str) -> ArrivingFiles:
    return ArrivingFiles.delivered_tables(data_dir)


def _out(lake: Lakehouse, name: str) -> tuple[str, str]:
    return fs.join(lake.root, "stream", name), fs.join(lake.root, "_checkpoints", name)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips appended by the stream (every arrived month), rejects quarantined alongside."""
    lake = _lake(spark, "stream-clean")
    trips.stream_clean_trips(spark, _files(data_dir), lake)
    return read_clean(spark, lake)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct arrived raw record once."""
    lake = _lake(spark, "stream-dedup")
    path, checkpoint = _out(lake, "dedup")
    trips.stream_dedup_trips(spark, _files(data_dir), path, checkpoint)
    return spark.read.schema(config.RAW_SCHEMA).parquet(path)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived rows whose pickup lies outside their file month, with how many months off."""
    lake = _lake(spark, "stream-late")
    path, checkpoint = _out(lake, "late_rows")
    trips.stream_late_rows(spark, _files(data_dir), path, checkpoint)
    return spark.read.schema("pickup_zone_id bigint, pickup_datetime timestamp_ntz, source_month string, months_off int").parquet(path)


def stream_zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone-hour metrics table as maintained by the stream."""
    lake = _lake(spark, "stream-hourly")
    path, checkpoint = _out(lake, "zone_hourly_metrics")
    trips.stream_zone_hourly_metrics(spark, _files(data_dir), path, checkpoint)
    return trips.newest_values(spark, path, gold.HOURLY_KEYS).select(*gold.HOURLY_KEYS, *HOURLY_MEASURES)


def stream_monthly_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly fee summary as maintained by the stream (every arrived month)."""
    lake = _lake(spark, "stream-fees")
    path, checkpoint = _out(lake, "monthly_cbd_fee_summary")
    trips.stream_monthly_fee_summary(spark, _files(data_dir), path, checkpoint)
    return spark.read.parquet(path)


def stream_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-month, per-rule rejection counts as maintained by the stream."""
    lake = _lake(spark, "stream-audit")
    path, checkpoint = _out(lake, "rejection_audit")
    trips.stream_rejection_audit(spark, _files(data_dir), path, checkpoint)
    return spark.read.parquet(path)


def stream_demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-zone before/after comparison as maintained by the stream."""
    lake = _lake(spark, "stream-shift")
    path, checkpoint = _out(lake, "demand_shift_by_zone")
    zones_path = fs.join(data_dir, f"{config.ZONES_TABLE}.parquet")
    trips.stream_demand_shift(spark, _files(data_dir), zones_path, path, checkpoint)
    return spark.read.parquet(path)


def stream_windowed_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly event-time windows of pickups per zone."""
    lake = _lake(spark, "stream-windows")
    path, checkpoint = _out(lake, "windowed_zone_counts")
    trips.stream_windowed_zone_counts(spark, _files(data_dir), path, checkpoint)
    return spark.read.schema(
        "window_start timestamp_ntz, window_end timestamp_ntz, pickup_zone_id bigint, trip_count bigint"
    ).parquet(path)
