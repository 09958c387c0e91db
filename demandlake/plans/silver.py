"""Raw and clean trip plans: reading months, the seven validity rules, and the reports on rejects.

Every function named after a report takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the
delivered tables (``taxi_trips``, ``taxi_trips_legacy``, ``taxi_zones``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import config
from demandlake.functions.calendar import month_index, month_key, month_key_index, period_flag, whole_second_minutes
from demandlake.operators import quality
from demandlake.sources import trips as trip_sources
from demandlake.sources.trips import TripSource, TripTables


def trip_rules() -> dict[str, Column]:
    """The seven validity rules, by name, in reporting order. A NULL operand fails its rule."""
    def zone_ok(c: str) -> Column:
        return F.col(c).between(config.FIRST_ZONE_ID, config.LAST_ZONE_ID)

    return {
        "fare": F.col("fare_amount") > 0,
        "distance": F.col("trip_distance") > 0,
        "passengers": F.col("passenger_count") > 0,
        "time_order": F.col("dropoff_datetime") > F.col("pickup_datetime"),
        "pickup_zone": zone_ok("pickup_zone_id"),
        "dropoff_zone": zone_ok("dropoff_zone_id"),
        "source_month": month_key("pickup_datetime") == F.col("source_month"),
    }


def clean(raw: DataFrame) -> DataFrame:
    """Rows passing all seven rules, projected to the 19 clean columns with the derived ones.

    Repeats stay. ``pickup_year_month`` is taken from ``source_month``, which the last rule has just
    proved equal to the pickup's month.
    """
    kept = quality.apply_rules(raw, trip_rules())
    pickup_date = F.to_date("pickup_datetime")
    return kept.select(
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        whole_second_minutes("pickup_datetime", "dropoff_datetime").alias("trip_duration_minutes"),
        "passenger_count",
        "trip_distance",
        "pickup_zone_id",
        "dropoff_zone_id",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        "congestion_surcharge",
        "cbd_congestion_fee",
        pickup_date.alias("pickup_date"),
        F.hour("pickup_datetime").cast("int").alias("pickup_hour"),
        F.col("source_month").alias("pickup_year_month"),
        period_flag(pickup_date, config.POLICY_START).alias("is_post_congestion_pricing"),
    )


def source(data_dir: str) -> TripTables:
    return TripTables.in_folder(data_dir)


def raw_trips(spark: SparkSession, data_dir: str | TripSource, months: Sequence[str] | None = None) -> DataFrame:
    src = data_dir if not isinstance(data_dir, str) else source(data_dir)
    return trip_sources.union_months(spark, src, months)


def clean_trips_of(spark: SparkSession, data_dir: str | TripSource, months: Sequence[str] | None = None) -> DataFrame:
    return clean(raw_trips(spark, data_dir, months))


# ---------------------------------------------------------------------------------------------------
# Queries over the delivered tables.


def scan_month(spark: SparkSession, data_dir: str, month: str = "2024-11") -> DataFrame:
    """One monthly file in the common raw schema, whichever layout it was written in."""
    return trip_sources.scan_month(spark, source(data_dir), month)


def union_months(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """The requested monthly files (default six) in both layouts as one raw trip set."""
    return raw_trips(spark, data_dir, months)


def clean_trips(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Clean trips of the requested months with duration, calendar columns and the period flag."""
    return clean_trips_of(spark, data_dir, months)


def rejection_audit(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """One row: raw, clean and rejected trip counts for one cleaning run, computed in a single pass. The
    rejected share is logged."""
    found = quality.rule_counts(raw_trips(spark, data_dir, months), trip_rules(), by=[]).first()
    counts = quality.audit_counts(found.raw_rows, found.clean_rows)
    return spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts))


def rule_rejection_counts(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per file month: raw rows, clean rows and rows failing each rule on its own."""
    return quality.rule_counts(raw_trips(spark, data_dir, months), trip_rules(), by=["source_month"])


def quarantine_rejects(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Every rejected raw trip with the names of the rules it broke."""
    return quality.reject_rows(raw_trips(spark, data_dir, months), trip_rules())


def duplicate_trip_report(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per file month: raw rows, distinct rows, repeated rows and the most copies of any one row.

    Grouping by all columns treats NULL as equal to NULL and NaN as equal to NaN. The first aggregate
    partially combines copies inside each task before the shuffle, so heavily repeated rows cost little.
    """
    raw = raw_trips(spark, data_dir, months)
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("source_month").agg(
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.max("_copies").cast("bigint").alias("max_copies"),
    )


def late_record_report(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per (file month, pickup month) pair that differ: how many trips and how many months off."""
    raw = raw_trips(spark, data_dir, months).select("pickup_datetime", "source_month")
    tagged = raw.select(
        "source_month",
        month_key("pickup_datetime").alias("pickup_year_month"),
        (month_index("pickup_datetime") - month_key_index("source_month")).cast("int").alias("months_off"),
    ).where(F.col("pickup_year_month") != F.col("source_month"))
    return tagged.groupBy("source_month", "pickup_year_month", "months_off").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def dedup_clean_trips(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Clean trips with exact repeated records reduced to one copy (all 19 columns compared)."""
    listed = trip_sources.resolve_months(months)
    distinct_months = list(dict.fromkeys(listed))
    return clean_trips_of(spark, data_dir, distinct_months).dropDuplicates()
