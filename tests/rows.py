"""Builders for small hand-made trip frames: a valid template row plus per-test overrides."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from demandlake import config

# An evening ride on a working day after the policy start, made up for the tests: 3.2 miles in 22.5 minutes.
_START, _END = datetime(2025, 2, 18, 17, 40), datetime(2025, 2, 18, 18, 2, 30)
_SHARED = {
    "vendor_id": 2,
    "pickup_datetime": _START,
    "dropoff_datetime": _END,
    "passenger_count": 2,
    "trip_distance": 3.2,
    "pickup_zone_id": 48,
    "dropoff_zone_id": 231,
    "payment_type": 2,
    "fare_amount": 16.0,
    "tip_amount": 0.0,
    "tolls_amount": 6.94,
    "total_amount": 31.69,
    "congestion_surcharge": 2.5,
    "cbd_congestion_fee": 0.75,
}
RAW_TEMPLATE = _SHARED | {
    "rate_code_id": 5,
    "store_and_fwd_flag": "Y",
    "extra": 2.5,
    "mta_tax": 0.5,
    "improvement_surcharge": 1.0,
    "airport_fee": 1.5,
    "source_month": "2025-02",
}
CLEAN_TEMPLATE = _SHARED | {
    "trip_duration_minutes": 22.5,
    "pickup_date": _START.date(),
    "pickup_hour": _START.hour,
    "pickup_year_month": "2025-02",
    "is_post_congestion_pricing": True,
}


def raw_frame(spark: SparkSession, *overrides: dict) -> DataFrame:
    rows = [{**RAW_TEMPLATE, **o} for o in overrides]
    names = config.RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], config.RAW_SCHEMA)


def clean_frame(spark: SparkSession, *overrides: dict) -> DataFrame:
    rows = [{**CLEAN_TEMPLATE, **o} for o in overrides]
    names = config.CLEAN_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], config.CLEAN_SCHEMA)


def post_day(d: date, **more) -> dict:
    """A clean-row override for a trip on day ``d`` with the period flag and month that day implies."""
    return {
        "pickup_date": d,
        "pickup_year_month": d.strftime("%Y-%m"),
        "is_post_congestion_pricing": d >= config.POLICY_START,
        **more,
    }


def zones_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, config.ZONE_SCHEMA)
