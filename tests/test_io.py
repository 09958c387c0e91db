"""Reading drifting monthly files, landing, and the clean-table writes of the refresh jobs."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from demandlake import config
from demandlake.jobs import refresh
from demandlake.sources import fs
from demandlake.sources.lake import Lakehouse, TableNotBuiltError, read_clean
from demandlake.sources.landing import land_months
from demandlake.sources.trips import LANDED_MARKER, LandingArea, MissingMonthError, TripTables, union_months
from demandlake.sources.zones import read_zone_lookup, write_zone_lookup_csv


def _current_layout(spark, month, pickup, **extra):
    row = {
        "VendorID": 1, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup.replace(minute=pickup.minute + 10),
        "passenger_count": 1, "trip_distance": 2.0, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 100,
        "DOLocationID": 150, "payment_type": 1, "fare_amount": 10.0, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 1.0,
        "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 12.5, "congestion_surcharge": 2.5,
        "Airport_fee": 0.0, "cbd_congestion_fee": 0.75, "source_month": month,
    }
    row.update(extra)
    names = config.CURRENT_LAYOUT.fieldNames()
    return spark.createDataFrame([tuple(row[n] for n in names)], config.CURRENT_LAYOUT)


def _legacy_layout(spark, month, pickup):
    row = {
        "VendorID": 2, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup.replace(minute=pickup.minute + 5),
        "PULocationID": 100, "DOLocationID": 120, "passenger_count": 2.0, "trip_distance": 1.0, "RatecodeID": 1.0,
        "store_and_fwd_flag": "N", "payment_type": 2, "fare_amount": 8.0, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 0.0,
        "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 9.5, "congestion_surcharge": 0.0,
        "airport_fee": 0.0, "source_month": month,
    }
    names = config.LEGACY_LAYOUT.fieldNames()
    return spark.createDataFrame([tuple(row[n] for n in names)], config.LEGACY_LAYOUT)


@pytest.fixture()
def delivered(spark, tmp_path):
    """A folder of delivered tables: one month in the older layout, two in the current one."""
    folder = str(tmp_path / "raw")
    legacy = _legacy_layout(spark, "2024-11", datetime(2024, 11, 3, 9, 0))
    current = _current_layout(spark, "2025-01", datetime(2025, 1, 10, 9, 0)).union(
        _current_layout(spark, "2025-02", datetime(2025, 2, 10, 9, 0))
    )
    legacy.write.parquet(f"{folder}/{config.LEGACY_TRIPS_TABLE}.parquet")
    current.write.parquet(f"{folder}/{config.TRIPS_TABLE}.parquet")
    zones = spark.createDataFrame([("100", "Manhattan", "Midtown", "Yellow Zone")], config.ZONE_SCHEMA)
    zones.write.parquet(f"{folder}/{config.ZONES_TABLE}.parquet")
    return folder


def test_layouts_align_to_one_schema(spark, delivered):
    raw = union_months(spark, TripTables.in_folder(delivered), ["2024-11", "2025-01"])
    assert raw.schema == config.RAW_SCHEMA
    rows = {r.source_month: r for r in raw.collect()}
    assert rows["2024-11"].passenger_count == 2 and rows["2024-11"].cbd_congestion_fee is None
    assert rows["2025-01"].cbd_congestion_fee == 0.75 and rows["2025-01"].airport_fee == 0.0


def test_a_month_listed_twice_is_doubled(spark, delivered):
    raw = union_months(spark, TripTables.in_folder(delivered), ["2025-01", "2025-01", "2024-11"])
    assert sorted(r.source_month for r in raw.collect()) == ["2024-11", "2025-01", "2025-01"]


def test_a_month_without_a_file_is_an_error(spark, delivered):
    with pytest.raises(MissingMonthError):
        union_months(spark, TripTables.in_folder(delivered), ["2025-01", "2023-01"])


def test_column_names_match_without_regard_to_case(spark, tmp_path):
    folder = tmp_path / "landing"
    odd = _current_layout(spark, "2025-01", datetime(2025, 1, 10, 9, 0)).withColumnRenamed("cbd_congestion_fee", "CBD_Congestion_Fee")
    odd = odd.withColumnRenamed("Airport_fee", "AIRPORT_FEE").drop("source_month")
    area = LandingArea(str(folder))
    odd.write.parquet(area.month_path("2025-01"))
    row = area.read(spark, ["2025-01"]).first()
    assert row.cbd_congestion_fee == 0.75 and row.source_month == "2025-01"


def test_lookup_text_survives_a_csv_round_trip(spark, tmp_path):
    # Made-up lookup rows for the test: a leading space, a trailing space, a non-number id, a NULL.
    rows = [(" 12", "Queens ", "Zone/With, comma", None), ("x", None, "Ünïcode", "Boro Zone")]
    zones = spark.createDataFrame(rows, config.ZONE_SCHEMA)
    path = str(tmp_path / "taxi_zone_lookup.csv")
    write_zone_lookup_csv(zones, path)
    back = sorted(tuple(r) for r in read_zone_lookup(spark, path).collect())
    assert back == sorted(rows)


def test_landing_skips_complete_copies_and_redoes_stopped_ones(spark, delivered, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    inputs = refresh.RawInputs.in_folder(delivered)
    first = land_months(spark, inputs.trips, inputs.zones_path, lake, ["2025-01", "2024-11", "2025-01"])
    assert [(r.position, r.month, r.action, r.row_count) for r in first] == [
        (1, "2025-01", "landed", 1), (2, "2024-11", "landed", 1), (3, "2025-01", "present", 1),
    ]
    os.remove(os.path.join(lake.landing.month_path("2024-11"), LANDED_MARKER))
    second = land_months(spark, inputs.trips, inputs.zones_path, lake, ["2025-01", "2024-11"])
    assert [r.action for r in second] == ["present", "landed"]
    assert fs.is_complete(spark, lake.landing.zones_path)


def test_landing_fails_on_a_missing_month_after_copying_earlier_ones(spark, delivered, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    inputs = refresh.RawInputs.in_folder(delivered)
    with pytest.raises(MissingMonthError):
        land_months(spark, inputs.trips, inputs.zones_path, lake, ["2025-01", "2023-01", "2025-02"])
    assert lake.landing.is_landed(spark, "2025-01")
    assert not lake.landing.is_landed(spark, "2025-02")


def test_silver_overwrite_replaces_the_whole_table(spark, delivered, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    src = TripTables.in_folder(delivered)
    refresh.silver_refresh(spark, src, lake, ["2025-01", "2025-02"])
    refresh.silver_refresh(spark, src, lake, ["2025-02"])
    assert {r.pickup_year_month for r in read_clean(spark, lake).collect()} == {"2025-02"}
    assert tuple(read_clean(spark, lake).columns) == config.CLEAN_COLUMNS


def test_replacing_partitions_keeps_other_months(spark, delivered, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    src = TripTables.in_folder(delivered)
    refresh.silver_refresh(spark, src, lake, ["2025-01", "2025-02"])
    refresh.replace_month_partitions(spark, src, lake, ["2025-02", "2025-02"])
    months = sorted(r.pickup_year_month for r in read_clean(spark, lake).collect())
    assert months == ["2025-01", "2025-02", "2025-02"]


def test_zero_raw_rows_write_an_empty_table(spark, tmp_path):
    area = LandingArea(str(tmp_path / "landing"))
    empty = _current_layout(spark, "2025-01", datetime(2025, 1, 10, 9, 0)).where(F.lit(False))
    empty.write.parquet(area.month_path("2025-01"))
    lake = Lakehouse(str(tmp_path / "lake"))
    assert refresh.silver_refresh(spark, area, lake, ["2025-01"]) == {"raw_count": 0, "clean_count": 0, "rejected_count": 0}
    assert read_clean(spark, lake).count() == 0


def test_gold_refresh_on_an_empty_clean_table(spark, delivered, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    src = TripTables.in_folder(delivered)
    refresh.silver_refresh(spark, src, lake, ["2025-01"])
    spark.createDataFrame([], config.CLEAN_SCHEMA).write.mode("overwrite").partitionBy("pickup_year_month").parquet(lake.clean_path)
    counts = refresh.gold_refresh(spark, lake, zones_path=fs.join(delivered, f"{config.ZONES_TABLE}.parquet"))
    assert counts == {"zone_hourly_metrics": 0, "demand_shift_by_zone": 0, "monthly_cbd_fee_summary": 0}


def test_reading_a_table_that_was_never_built_says_so(spark, tmp_path):
    with pytest.raises(TableNotBuiltError):
        read_clean(spark, Lakehouse(str(tmp_path / "nothing")))


def test_full_refresh_twice_lands_nothing_new_and_gives_the_same_tables(spark, delivered, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    inputs = refresh.RawInputs.in_folder(delivered)
    first = refresh.full_refresh(spark, inputs, lake, ["2024-11", "2025-01", "2025-02"])
    before = sorted(read_clean(spark, lake).collect())
    second = refresh.full_refresh(spark, inputs, lake, ["2024-11", "2025-01", "2025-02"])
    assert first == second == {"clean_trips": 3, "zone_hourly_metrics": 3, "demand_shift_by_zone": 1, "monthly_cbd_fee_summary": 2}
    assert sorted(read_clean(spark, lake).collect()) == before
    report = land_months(spark, inputs.trips, inputs.zones_path, lake, ["2024-11", "2025-01", "2025-02"])
    assert {r.action for r in report} == {"present"}


def test_refresh_by_request_records_failures_and_goes_on(spark, delivered, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    inputs = refresh.RawInputs.in_folder(delivered)
    requests = spark.createDataFrame(
        [(2, datetime(2025, 4, 2), ["2025-01", "2023-01"]), (1, datetime(2025, 4, 1), ["2025-02"]), (3, datetime(2025, 4, 3), ["2025-01", "2025-01"])],
        "request_id bigint, requested_at timestamp_ntz, months array<string>",
    )
    out = refresh.refresh_by_request(spark, inputs, lake, requests)
    assert [(o.request_id, o.status, o.raw_count) for o in out] == [(1, "ok", 1), (2, "failed", None), (3, "ok", 2)]
    assert read_clean(spark, lake).count() == 2


def test_command_line_runs_a_full_refresh(spark, delivered, tmp_path, capsys):
    import json

    from demandlake.jobs.cli import main

    lake = str(tmp_path / "lake")
    assert main(["full-refresh", "--data-dir", delivered, "--lake", lake, "2024-11", "2025-01"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["clean_trips"] == 2 and counts["monthly_cbd_fee_summary"] == 1
    assert main(["land", "--data-dir", delivered, "--lake", lake, "2025-01"]) == 0
    landed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert [r["action"] for r in landed] == ["present"]


def test_a_landed_copy_keeps_columns_order_and_types(spark, delivered, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    inputs = refresh.RawInputs.in_folder(delivered)
    land_months(spark, inputs.trips, inputs.zones_path, lake, ["2024-11", "2025-01"])
    for month, table in (("2024-11", config.LEGACY_TRIPS_TABLE), ("2025-01", config.TRIPS_TABLE)):
        landed = spark.read.parquet(lake.landing.month_path(month))
        source = spark.read.parquet(f"{delivered}/{table}.parquet").where(F.col("source_month") == month)
        assert landed.schema == source.schema
        assert sorted(landed.collect()) == sorted(source.collect())
