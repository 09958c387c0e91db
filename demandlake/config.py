"""Constants and declared schemas of the taxi profile.

Everything specific to taxi trips lives here so that the generic operators stay parameterised.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import types as T

# The toll-zone charge started on this date; trips picked up on it count as "after".
POLICY_START = date(2025, 1, 5)

# Months processed when a caller passes no month list: three on each side of the policy start.
DEFAULT_MONTHS: tuple[str, ...] = ("2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03")

# Real zone ids run from 1 to 263; 264 ("Unknown") and 265 (outside the service area) are placeholders.
FIRST_ZONE_ID = 1
LAST_ZONE_ID = 263

# Raw column names as delivered -> normalised names. Matched without regard to case.
RENAMES: dict[str, str] = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_zone_id",
    "DOLocationID": "dropoff_zone_id",
    "Airport_fee": "airport_fee",
}

# Source table names inside a raw data folder.
TRIPS_TABLE = "taxi_trips"
LEGACY_TRIPS_TABLE = "taxi_trips_legacy"
PRIOR_TRIPS_TABLE = "taxi_trips_prior_year"
ZONES_TABLE = "taxi_zones"
CALENDAR_TABLE = "day_calendar"
REQUESTS_TABLE = "refresh_requests"
TRIP_TABLES: tuple[str, ...] = (TRIPS_TABLE, LEGACY_TRIPS_TABLE)


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_LONG, _DOUBLE, _STRING = T.LongType(), T.DoubleType(), T.StringType()
_TS = T.TimestampNTZType()

# Common raw schema: every monthly file, whatever its layout, is aligned to this.
RAW_SCHEMA = _schema(
    [
        ("vendor_id", _LONG),
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("passenger_count", _LONG),
        ("trip_distance", _DOUBLE),
        ("rate_code_id", _LONG),
        ("store_and_fwd_flag", _STRING),
        ("pickup_zone_id", _LONG),
        ("dropoff_zone_id", _LONG),
        ("payment_type", _LONG),
        ("fare_amount", _DOUBLE),
        ("extra", _DOUBLE),
        ("mta_tax", _DOUBLE),
        ("tip_amount", _DOUBLE),
        ("tolls_amount", _DOUBLE),
        ("improvement_surcharge", _DOUBLE),
        ("total_amount", _DOUBLE),
        ("congestion_surcharge", _DOUBLE),
        ("airport_fee", _DOUBLE),
        ("cbd_congestion_fee", _DOUBLE),
        ("source_month", _STRING),
    ]
)

# What a trip is charged; a refund repeats its trip with all of these negated.
CHARGES: tuple[str, ...] = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
)

# Clean trip table: 19 columns in this order; partitioned by pickup_year_month on disk.
CLEAN_SCHEMA = _schema(
    [
        ("vendor_id", _LONG),
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("trip_duration_minutes", _DOUBLE),
        ("passenger_count", _LONG),
        ("trip_distance", _DOUBLE),
        ("pickup_zone_id", _LONG),
        ("dropoff_zone_id", _LONG),
        ("payment_type", _LONG),
        ("fare_amount", _DOUBLE),
        ("tip_amount", _DOUBLE),
        ("tolls_amount", _DOUBLE),
        ("total_amount", _DOUBLE),
        ("congestion_surcharge", _DOUBLE),
        ("cbd_congestion_fee", _DOUBLE),
        ("pickup_date", T.DateType()),
        ("pickup_hour", T.IntegerType()),
        ("pickup_year_month", _STRING),
        ("is_post_congestion_pricing", T.BooleanType()),
    ]
)
CLEAN_COLUMNS: tuple[str, ...] = tuple(CLEAN_SCHEMA.fieldNames())

# Zone lookup: delivered as headered text, every column a string.
ZONE_SCHEMA = _schema([("LocationID", _STRING), ("Borough", _STRING), ("Zone", _STRING), ("service_zone", _STRING)])

# Aggregate tables rebuilt by the gold refresh, in write order.
GOLD_TABLES: tuple[str, ...] = ("zone_hourly_metrics", "demand_shift_by_zone", "monthly_cbd_fee_summary")
CLEAN_TABLE = "clean_trips"
QUARANTINE_TABLE = "quarantine_trips"

_INT = T.IntegerType()

# Layouts in which monthly files are delivered, as declared for streaming reads.
CURRENT_LAYOUT = _schema(
    [
        ("VendorID", _LONG),
        ("tpep_pickup_datetime", _TS),
        ("tpep_dropoff_datetime", _TS),
        ("passenger_count", _LONG),
        ("trip_distance", _DOUBLE),
        ("RatecodeID", _LONG),
        ("store_and_fwd_flag", _STRING),
        ("PULocationID", _LONG),
        ("DOLocationID", _LONG),
        ("payment_type", _LONG),
        ("fare_amount", _DOUBLE),
        ("extra", _DOUBLE),
        ("mta_tax", _DOUBLE),
        ("tip_amount", _DOUBLE),
        ("tolls_amount", _DOUBLE),
        ("improvement_surcharge", _DOUBLE),
        ("total_amount", _DOUBLE),
        ("congestion_surcharge", _DOUBLE),
        ("Airport_fee", _DOUBLE),
        ("cbd_congestion_fee", _DOUBLE),
        ("source_month", _STRING),
    ]
)
LEGACY_LAYOUT = _schema(
    [
        ("VendorID", _INT),
        ("tpep_pickup_datetime", _TS),
        ("tpep_dropoff_datetime", _TS),
        ("PULocationID", _INT),
        ("DOLocationID", _INT),
        ("passenger_count", _DOUBLE),
        ("trip_distance", _DOUBLE),
        ("RatecodeID", _DOUBLE),
        ("store_and_fwd_flag", _STRING),
        ("payment_type", _LONG),
        ("fare_amount", _DOUBLE),
        ("extra", _DOUBLE),
        ("mta_tax", _DOUBLE),
        ("tip_amount", _DOUBLE),
        ("tolls_amount", _DOUBLE),
        ("improvement_surcharge", _DOUBLE),
        ("total_amount", _DOUBLE),
        ("congestion_surcharge", _DOUBLE),
        ("airport_fee", _DOUBLE),
        ("source_month", _STRING),
    ]
)
LAYOUTS: dict[str, T.StructType] = {TRIPS_TABLE: CURRENT_LAYOUT, LEGACY_TRIPS_TABLE: LEGACY_LAYOUT}
