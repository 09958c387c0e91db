"""Batch jobs, streams and scheduled runs on one lake; monthly files whose name alone tells their month."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from demandlake import config
from demandlake.jobs import refresh
from demandlake.plans import profile, silver
from demandlake.sources import fs
from demandlake.sources.lake import REPLACING, HalfReplacedError, Lakehouse, read_clean, read_gold
from demandlake.sources.trips import MissingMonthError, MonthFiles, TripTables
from demandlake.sources.zones import read_zone_lookup, write_zone_lookup_csv
from demandlake.streaming.trips import ArrivingFiles, stream_clean_trips
from tests.compare import normalise


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    """The delivered trips as one Parquet file per table and month, without their month column."""
    folder = tmp_path_factory.mktemp("published")
    for table in config.TRIP_TABLES:
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        for month in TripTables((f"{small_dir}/{table}.parquet",)).all_months(spark):
            one = rows.where(F.col("source_month") == month).drop("source_month").toArrow()
            pq.write_table(one, folder / f"{table}_{month}.parquet")
    zones = read_zone_lookup(spark, f"{small_dir}/{config.ZONES_TABLE}.parquet")
    write_zone_lookup_csv(zones, str(folder / "taxi_zone_lookup.csv"))
    return folder


def _everything(spark, small_dir):
    return normalise(silver.clean_trips(spark, small_dir, sorted(TripTables.in_folder(small_dir).all_months(spark))).collect())


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_refresh_from_month_files_in_either_format(spark, small_dir, published, tmp_path, fmt):
    lake = Lakehouse(str(tmp_path / "lake"), fmt)
    refresh.full_refresh(spark, refresh.RawInputs.month_files(str(published)), lake)
    assert normalise(read_clean(spark, lake).collect()) == normalise(silver.clean_trips(spark, small_dir).collect())
    assert read_gold(spark, lake, "monthly_cbd_fee_summary").count() == 3
    assert any(n.endswith(f".{fmt}") for n in fs.names(spark, lake.gold_path("demand_shift_by_zone")))


def test_month_files_read_directly_and_a_missing_month_fails(spark, small_dir, published):
    source = MonthFiles(str(published))
    twice = ["2024-11", "2025-01", "2025-01"]
    expected = silver.union_months(spark, small_dir, twice)
    assert normalise(source.read(spark, twice).collect()) == normalise(expected.collect())
    with pytest.raises(MissingMonthError):
        source.read(spark, ["2023-01"])


def test_stream_joins_a_batch_table_and_a_correction_replaces_both_kinds_of_rows(spark, small_dir, published, tmp_path):
    lake, source = Lakehouse(str(tmp_path / "lake")), TripTables.in_folder(small_dir)
    refresh.silver_refresh(spark, source, lake)
    later = tuple((f"{table}_{month}.parquet", table) for table, month in ((config.TRIPS_TABLE, "2025-04"), (config.LEGACY_TRIPS_TABLE, "2024-09")))
    files = ArrivingFiles(str(published), later, max_files_per_trigger=1)
    stream_clean_trips(spark, files, lake)
    stream_clean_trips(spark, files, lake)
    everything = _everything(spark, small_dir)
    assert normalise(read_clean(spark, lake).collect()) == everything
    refresh.replace_month_partitions(spark, source, lake, ["2025-01", "2025-04"])
    assert normalise(read_clean(spark, lake).collect()) == everything


def test_a_stopped_replacement_is_noticed_until_it_is_repeated(spark, small_dir, tmp_path):
    lake, source = Lakehouse(str(tmp_path / "lake")), TripTables.in_folder(small_dir)
    refresh.silver_refresh(spark, source, lake)
    fs.touch(spark, fs.join(lake.clean_path, f"{REPLACING}2025-02"))  # what a stopped run leaves
    with pytest.raises(HalfReplacedError, match="2025-02"):
        read_clean(spark, lake)
    refresh.replace_month_partitions(spark, source, lake, ["2025-02"])
    assert normalise(read_clean(spark, lake).collect()) == normalise(silver.clean_trips(spark, small_dir).collect())


def test_months_are_written_side_by_side_instead_of_sorted(spark, small_dir, tmp_path, monkeypatch):
    name, save, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.save, {}

    def noted(writer, path):
        seen[path] = int(spark.conf.get(name))
        save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    lake = Lakehouse(str(tmp_path / "lake"))
    refresh.full_refresh(spark, refresh.RawInputs.in_folder(small_dir), lake)
    assert min(seen[lake.landing.trips_root], seen[lake.clean_path]) >= len(config.DEFAULT_MONTHS)
    assert spark.conf.get(name) == "0"


def test_new_months_are_found_added_once_and_finished_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    lake, inputs = Lakehouse(str(tmp_path / "lake")), refresh.RawInputs.in_folder(small_dir)
    refresh.full_refresh(spark, inputs, lake)
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "update_gold", lambda *_: 1 / 0)  # stops after the clean table
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_new_months(spark, inputs, lake)
    second = refresh.refresh_new_months(spark, inputs, lake)
    assert [s.month for s in second if s.action == "added"] == ["2024-09", "2025-04"]
    assert sum(s.raw_count for s in second) == sum(spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in config.TRIP_TABLES)
    assert normalise(read_clean(spark, lake).collect()) == _everything(spark, small_dir)
    assert read_gold(spark, lake, "zone_hourly_metrics").agg(F.sum("trip_count")).first()[0] == sum(s.clean_count for s in second)
    third = refresh.refresh_new_months(spark, inputs, lake)
    assert {s.action for s in third} == {"kept"} and [s.clean_count for s in third] == [s.clean_count for s in second]


def test_profile_of_values_that_look_different_but_are_equal(spark, tmp_path):
    schema = "tpep_pickup_datetime timestamp_ntz, VendorID int, fare_amount double, store_and_fwd_flag string, source_month string"
    at = datetime(2025, 1, 2)
    rows = [(at, 1, -0.0, "N", "2025-01"), (at, 1, 0.0, "n", "2025-01"), (at, 2, float("nan"), None, "2025-01"), (at, None, None, "N", "2025-01")]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "trips"))
    found = {r.column_name: tuple(r)[2:] for r in profile.profile_files(spark, TripTables((str(tmp_path / "trips"),))).collect()}
    assert len(found) == 20
    assert found["vendor_id"] == (True, 4, 1, 2, 1.0, 2.0)
    assert found["fare_amount"][:5] == (True, 4, 1, 2, 0.0) and str(found["fare_amount"][4]) == "0.0"
    assert str(found["fare_amount"][5]) == "nan"
    assert found["store_and_fwd_flag"] == (True, 4, 1, 2, None, None)
    assert found["pickup_datetime"] == (True, 4, 0, 1, None, None)
    assert found["cbd_congestion_fee"] == (False, 4, 4, 0, None, None)
