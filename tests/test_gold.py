"""Aggregate tables, checked on short made-up trip logs whose figures are worked out by hand."""

from __future__ import annotations

import re
from datetime import date

import pytest

from demandlake.plans import gold
from tests.plans import explain_text
from tests.rows import clean_frame, post_day, zones_frame


def test_a_night_at_two_zones_is_split_by_zone_date_and_hour(spark):
    """Zone 7 has three rides before midnight and one after it; zone 9 shares the hour with one."""
    night, morning = date(2025, 3, 7), date(2025, 3, 8)
    ride = lambda zone, day, hour, fare, miles, total, minutes: post_day(
        day, pickup_zone_id=zone, pickup_hour=hour, fare_amount=fare, trip_distance=miles, total_amount=total, trip_duration_minutes=minutes
    )
    log = clean_frame(
        spark,
        ride(7, night, 23, 9.0, 1.5, 13.25, 6.0),
        ride(7, night, 23, 30.0, 12.0, 41.0, 27.0),
        ride(7, night, 23, 8.0, 2.0, 10.75, 9.0),
        ride(7, morning, 0, 7.0, 1.0, 9.5, 4.0),
        ride(9, night, 23, 50.0, 20.0, 61.5, 40.0),
    )
    rows = {(r.pickup_zone_id, r.pickup_date, r.pickup_hour): r for r in gold.build_zone_hourly_metrics(log).collect()}
    assert {k: r.trip_count for k, r in rows.items()} == {(7, night, 23): 3, (7, morning, 0): 1, (9, night, 23): 1}
    busy = rows[7, night, 23]
    assert busy.total_revenue == pytest.approx(65.0)
    assert busy.avg_fare_per_mile == pytest.approx((6.0 + 2.5 + 4.0) / 3)  # each ride's own ratio, then the mean


def test_demand_shift_of_a_street_that_lost_and_one_that_gained(spark):
    """Zone 61: 5 and 3 trips on two days before (4 a day), 3 on one day after. Zone 62 is served after the
    start only, zone 63 before it only. Ids in the lookup are text: one padded, one repeated, one unusable."""
    before, later, after = date(2024, 11, 4), date(2024, 11, 29), date(2025, 1, 5)
    trips = [(61, before)] * 5 + [(61, later)] * 3 + [(61, after)] * 3 + [(62, after)] * 2 + [(63, later)]
    lookup = [(" 61", "Queens", "Long Street", None), ("62", "Bronx", "North", None), ("62", "Bronx", "Northside", None), ("sixty", "Queens", "?", None)]
    shift = gold.build_demand_shift_by_zone(clean_frame(spark, *[post_day(d, pickup_zone_id=z) for z, d in trips]), zones_frame(spark, lookup))
    got = sorted((r.pickup_zone_id, r.zone_name or "", r.avg_daily_trips_before, r.avg_daily_trips_after, r.pct_change) for r in shift.collect())
    assert got == [(61, "Long Street", 4.0, 3.0, -25.0), (62, "North", 0.0, 2.0, None), (62, "Northside", 0.0, 2.0, None), (63, "", 1.0, 0.0, -100.0)]


def test_fee_summary_of_a_month_with_refunds_and_one_without_fees(spark):
    """February: 5 trips, 2 charged, one refunded, one free and one unknown. March: the fee is never known."""
    fees = [(date(2025, 2, 3), f) for f in (0.75, 0.75, -0.75, 0.0, None)] + [(date(2025, 3, 3), None)] * 4 + [(date(2025, 1, 4), 0.75)]
    rows = gold.build_monthly_fee_summary(clean_frame(spark, *[post_day(d, cbd_congestion_fee=f) for d, f in fees])).collect()
    got = {r.pickup_year_month: (r.total_trips, r.trips_charged_cbd_fee, r.total_cbd_fee_revenue, r.pct_trips_charged_cbd_fee) for r in rows}
    assert got == {"2025-02": (5, 2, 0.75, 40.0), "2025-03": (4, 0, None, 0.0)}


def test_hourly_counts_sum_to_the_clean_rows(spark, small_dir):
    from pyspark.sql import functions as F

    from demandlake.plans.silver import clean_trips

    total = gold.zone_hourly_metrics(spark, small_dir).agg(F.sum("trip_count")).first()[0]
    assert total == clean_trips(spark, small_dir).count()


def test_demand_shift_plan_broadcasts_the_lookup_and_stays_in_the_jvm(spark, small_dir):
    plan = explain_text(gold.demand_shift_by_zone(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    scans = re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)
    assert len(scans) == 3  # two trip layouts and the lookup: the trips are scanned once
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_input_partitioning(spark, small_dir):
    from demandlake.plans.silver import clean_trips

    zones = gold.zones(spark, small_dir)
    base = clean_trips(spark, small_dir)
    a = sorted(gold.build_demand_shift_by_zone(base, zones).collect())
    b = sorted(gold.build_demand_shift_by_zone(base.repartition(13), zones).collect())
    assert a == b
