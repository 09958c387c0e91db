"""Aggregate tables built from clean trips: zone-hour metrics, the demand shift and fee uptake.

The ``build_*`` functions are pure ``DataFrame -> DataFrame`` steps over a clean trip frame (they need only
the columns they use, so a narrower frame works); the report-named functions read the delivered tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import config
from demandlake.functions.numeric import ratio, share_pct
from demandlake.operators import compare
from demandlake.operators.joins import attach_lookup
from demandlake.plans.silver import clean_trips_of
from demandlake.sources import fs
from demandlake.sources.zones import read_zone_lookup

HOURLY_KEYS = ["pickup_zone_id", "pickup_date", "pickup_hour", "pickup_year_month", "is_post_congestion_pricing"]
FLAG = "is_post_congestion_pricing"


def build_zone_hourly_metrics(clean: DataFrame) -> DataFrame:
    """Per zone, date and hour: trips, revenue, mean fare per mile (mean of ratios), distance, duration."""
    return clean.groupBy(*HOURLY_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg(ratio("fare_amount", "trip_distance")).alias("avg_fare_per_mile"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def build_daily_zone_counts(clean: DataFrame) -> DataFrame:
    """Trips per pickup zone and date, tagged with the period; days without trips are absent."""
    return compare.daily_totals(clean, ["pickup_zone_id"])


def build_period_daily_average(clean: DataFrame) -> DataFrame:
    """Mean daily trips per zone and period over the days with trips, and how many such days."""
    return compare.period_means(build_daily_zone_counts(clean), ["pickup_zone_id"])


def build_demand_shift_by_zone(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone: mean daily trips before and after the policy start, % change, borough and name.

    Two partial/final aggregates (zone-day counts, then the per-zone conditional means) shuffle only
    pre-combined rows, so a zone holding a third of all trips costs one row per task; the lookup join
    happens after aggregation, on at most one row per zone, against a size-checked broadcast.
    """
    return demand_shift_of_days(build_daily_zone_counts(clean), zones)


def demand_shift_of_days(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """The same from the trips per zone and day, as :func:`build_daily_zone_counts` gives them."""
    shift = compare.period_shift(daily, ["pickup_zone_id"])
    enriched = attach_lookup(
        shift, zones, "pickup_zone_id", "LocationID", {"Borough": "borough", "Zone": "zone_name"}
    )
    return enriched.select(
        "pickup_zone_id", "borough", "zone_name", "avg_daily_trips_before", "avg_daily_trips_after", "pct_change"
    )


def fee_uptake(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: trips, trips charged the toll-zone fee (> 0), fee revenue and the share charged.

    NULL, zero and negative fees are not charged; revenue sums the non-NULL fees, negatives included, and
    is NULL when every fee is NULL.
    """
    counted = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.coalesce(F.col("cbd_congestion_fee") > 0, F.lit(False))).alias("trips_charged_cbd_fee"),
        F.sum("cbd_congestion_fee").alias("total_cbd_fee_revenue"),
    )
    return counted.withColumn(
        "pct_trips_charged_cbd_fee", share_pct("trips_charged_cbd_fee", "total_trips")
    )


def after_policy(clean: DataFrame) -> DataFrame:
    """Trips on or after the policy start. The month bound lets a month-partitioned table prune folders."""
    first_month = config.POLICY_START.strftime("%Y-%m")
    return clean.where((F.col("pickup_year_month") >= F.lit(first_month)) & F.col(FLAG))


def build_monthly_fee_summary(clean: DataFrame) -> DataFrame:
    return fee_uptake(after_policy(clean), ["pickup_year_month"])


def build_clean_month_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_year_month").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("pickup_date").alias("trip_days")
    )


# ---------------------------------------------------------------------------------------------------
# Queries over the delivered tables.


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zone_lookup(spark, fs.join(data_dir, f"{config.ZONES_TABLE}.parquet"))


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as delivered: four text columns, text unchanged, repeats and odd ids kept."""
    return zones(spark, data_dir)


def zone_hourly_metrics(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Hourly demand, revenue, fare per mile, distance and duration per pickup zone, date and hour."""
    return build_zone_hourly_metrics(clean_trips_of(spark, data_dir, months))


def daily_zone_counts(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Trips per pickup zone and pickup date, tagged with the before/after period."""
    return build_daily_zone_counts(clean_trips_of(spark, data_dir, months))


def period_daily_average(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Average daily pickups per zone in each period, over the days on which the zone had trips."""
    return build_period_daily_average(clean_trips_of(spark, data_dir, months))


def demand_shift_by_zone(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone: average daily trips before and after the policy start, % change, names."""
    return build_demand_shift_by_zone(clean_trips_of(spark, data_dir, months), zones(spark, data_dir))


def monthly_fee_summary(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Month by month after the policy start: trips, trips charged the fee, revenue, share charged."""
    return build_monthly_fee_summary(clean_trips_of(spark, data_dir, months))


def clean_month_counts(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Rows and distinct pickup days of each month partition of the clean trip table."""
    return build_clean_month_counts(clean_trips_of(spark, data_dir, months))
