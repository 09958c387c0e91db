"""Validity rules and derived columns, checked on made-up trip logs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from demandlake.operators import quality
from demandlake.plans.silver import clean, trip_rules
from tests.plans import explain_text
from tests.rows import RAW_TEMPLATE, raw_frame

NAN = float("nan")
AT = RAW_TEMPLATE["pickup_datetime"]

# What is wrong with a trip, and the rules that must say so; several faults can meet in one trip.
FAULTS = [
    ({}, []),
    ({"fare_amount": 0.01, "trip_distance": 0.01, "passenger_count": 9}, []),
    ({"fare_amount": NAN, "trip_distance": NAN}, []),
    ({"pickup_zone_id": 1, "dropoff_zone_id": 263}, []),
    ({"fare_amount": -16.0, "total_amount": -31.69}, ["fare"]),
    ({"fare_amount": None, "passenger_count": None}, ["fare", "passengers"]),
    ({"trip_distance": -0.0}, ["distance"]),
    ({"dropoff_datetime": AT}, ["time_order"]),
    ({"dropoff_datetime": None, "dropoff_zone_id": None}, ["time_order", "dropoff_zone"]),
    ({"pickup_zone_id": -1, "dropoff_zone_id": 264}, ["pickup_zone", "dropoff_zone"]),
    ({"source_month": "2025-03"}, ["source_month"]),
    ({"fare_amount": 0.0, "trip_distance": None, "passenger_count": 0, "pickup_zone_id": 265, "source_month": "2024-02"}, ["fare", "distance", "passengers", "pickup_zone", "source_month"]),
]


def test_every_fault_is_named_and_keeps_the_trip_out(spark):
    raw = raw_frame(spark, *[{**change, "vendor_id": i} for i, (change, _) in enumerate(FAULTS)])
    named = {r.vendor_id: set(r.failed_rules) for r in quality.reject_rows(raw, trip_rules()).collect()}
    assert named == {i: set(rules) for i, (_, rules) in enumerate(FAULTS) if rules}
    assert sorted(r.vendor_id for r in clean(raw).collect()) == [i for i, (_, rules) in enumerate(FAULTS) if not rules]
    counts = quality.rule_counts(raw, trip_rules(), by=[]).first()
    assert (counts.raw_rows, counts.clean_rows) == (12, 4)
    for rule in trip_rules():
        assert counts[f"fail_{rule}"] == sum(rule in rules for _, rules in FAULTS), rule


@pytest.mark.parametrize(
    ("start", "seconds", "minutes", "after"),
    [
        (datetime(2025, 1, 4, 23, 59, 59), 5400, 90.0, False),  # the last second before the start, over midnight
        (datetime(2025, 1, 5), 1, 0.02, True),
        (datetime(2024, 10, 31, 23, 30), 3605, 60.08, False),  # ends in another month than its file's
        (datetime(2025, 3, 9, 6, 0, 0, 999_000), 59.002, 1.0, True),  # fractions are cut from both ends, not rounded
    ],
)
def test_derived_columns(spark, start, seconds, minutes, after):
    trip = {"pickup_datetime": start, "dropoff_datetime": start + timedelta(seconds=seconds), "source_month": f"{start:%Y-%m}"}
    first, second = clean(raw_frame(spark, trip, trip)).collect()  # repeats are kept
    assert first == second
    assert (first.trip_duration_minutes, first.is_post_congestion_pricing) == (minutes, after)
    assert (first.pickup_date, first.pickup_hour, first.pickup_year_month) == (date(start.year, start.month, start.day), start.hour, f"{start:%Y-%m}")


def test_clean_has_the_nineteen_columns_in_order(spark):
    from demandlake import config

    assert tuple(clean(raw_frame(spark, {})).columns) == config.CLEAN_COLUMNS


def test_rules_push_down_to_the_scan(spark, small_dir):
    from demandlake.plans.silver import clean_trips

    plan = explain_text(clean_trips(spark, small_dir))
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "In(source_month, [2024-10,2024-11,2024-12,2025-01,2025-02,2025-03])" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
