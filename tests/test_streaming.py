"""Streaming jobs: exactly-once results across restarts and late-arriving files, equal to the batch jobs."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from demandlake import config
from demandlake.plans import gold, silver
from demandlake.sources.lake import Lakehouse, read_clean, read_quarantine
from demandlake.streaming import queries
from demandlake.streaming import trips as streams
from demandlake.streaming.trips import ArrivingFiles
from tests.compare import normalise


def _arrivals(small_dir, folder):
    """Copy the delivered tables into a fresh arrival folder, as files that have just landed."""
    folder.mkdir()
    for name in config.TRIP_TABLES:
        shutil.copy(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    return ArrivingFiles(str(folder), tuple((f"{n}.*parquet", n) for n in config.TRIP_TABLES))


def test_clean_stream_equals_batch_and_survives_a_restart(spark, small_dir, tmp_path):
    files = _arrivals(small_dir, tmp_path / "arrivals")
    lake = Lakehouse(str(tmp_path / "lake"))
    streams.stream_clean_trips(spark, files, lake)
    streams.stream_clean_trips(spark, files, lake)  # restart with nothing new: no row repeated
    months = sorted(silver.source(small_dir).months_present(spark, ["2024-09", "2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2025-04"]))
    batch = silver.clean_trips(spark, small_dir, months)
    assert normalise(read_clean(spark, lake).collect()) == normalise(batch.collect())
    rejects = read_quarantine(spark, lake)
    assert rejects.count() + read_clean(spark, lake).count() == silver.union_months(spark, small_dir, months).count()


def test_aggregate_stream_counts_a_late_file_once(spark, small_dir, tmp_path):
    files = _arrivals(small_dir, tmp_path / "arrivals")
    out, ck = str(tmp_path / "fees"), str(tmp_path / "ck")
    streams.stream_monthly_fee_summary(spark, files, out, ck)
    first = {r.pickup_year_month: r.total_trips for r in spark.read.parquet(out).collect()}
    # A re-sent copy of the current-layout file arrives later under a new name.
    shutil.copy(f"{small_dir}/{config.TRIPS_TABLE}.parquet", tmp_path / "arrivals" / f"{config.TRIPS_TABLE}.resent.parquet")
    streams.stream_monthly_fee_summary(spark, files, out, ck)
    streams.stream_monthly_fee_summary(spark, files, out, ck)
    second = {r.pickup_year_month: r.total_trips for r in spark.read.parquet(out).collect()}
    assert second == {m: 2 * n for m, n in first.items()}


def test_dedup_stream_passes_each_record_once(spark, small_dir, tmp_path):
    files = _arrivals(small_dir, tmp_path / "arrivals")
    out, ck = str(tmp_path / "dedup"), str(tmp_path / "ck")
    streams.stream_dedup_trips(spark, files, out, ck)
    shutil.copy(f"{small_dir}/{config.TRIPS_TABLE}.parquet", tmp_path / "arrivals" / f"{config.TRIPS_TABLE}.resent.parquet")
    streams.stream_dedup_trips(spark, files, out, ck)
    got = spark.read.parquet(out)
    months = ["2024-09", "2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2025-04"]
    present = sorted(silver.source(small_dir).months_present(spark, months))
    assert got.count() == silver.union_months(spark, small_dir, present).distinct().count()


def test_demand_shift_stream_matches_batch(spark, small_dir, tmp_path):
    files = _arrivals(small_dir, tmp_path / "arrivals")
    out, ck = str(tmp_path / "shift"), str(tmp_path / "ck")
    zones_path = f"{small_dir}/{config.ZONES_TABLE}.parquet"
    streams.stream_demand_shift(spark, files, zones_path, out, ck)
    months = sorted(silver.source(small_dir).months_present(spark, ["2024-09", "2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2025-04"]))
    batch = gold.build_demand_shift_by_zone(silver.clean_trips(spark, small_dir, months), gold.zones(spark, small_dir))
    assert normalise(spark.read.parquet(out).collect()) == normalise(batch.collect())


@pytest.fixture(scope="module")
def table_folders(spark, small_dir, tmp_path_factory):
    """The delivered tables as folders of several files each."""
    folder = tmp_path_factory.mktemp("tables")
    for name in (*config.TRIP_TABLES, config.ZONES_TABLE):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _check_same_from_folders(query, spark, small_dir, table_folders):
    """Tables of one file and of several give the same rows, and any at all; sums may differ in their last digits."""
    one, several = (normalise(query(spark, folder).collect()) for folder in (small_dir, table_folders))
    assert one and len(one) == len(several)
    for a, b in zip(one, several):
        assert all(x == pytest.approx(y, rel=1e-9) if isinstance(x, float) else x == y for x, y in zip(a, b))


def test_demand_shift_stream_reads_tables_of_several_files(spark, small_dir, table_folders):
    _check_same_from_folders(queries.stream_demand_shift, spark, small_dir, table_folders)


def test_fee_summary_stream_reads_tables_of_several_files(spark, small_dir, table_folders):
    _check_same_from_folders(queries.stream_monthly_fee_summary, spark, small_dir, table_folders)


def test_rejection_audit_stream_reads_tables_of_several_files(spark, small_dir, table_folders):
    _check_same_from_folders(queries.stream_rejection_audit, spark, small_dir, table_folders)


def test_hourly_metrics_stream_reads_tables_of_several_files(spark, small_dir, table_folders):
    _check_same_from_folders(queries.stream_zone_hourly_metrics, spark, small_dir, table_folders)


def test_windowed_counts_close_windows_and_drop_later_rows(spark, tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()
    files = ArrivingFiles(str(folder), ((f"{config.TRIPS_TABLE}.*parquet", config.TRIPS_TABLE),))
    out, ck = str(tmp_path / "windows"), str(tmp_path / "ck")

    def arrive(name, pickups):
        from tests.test_io import _current_layout

        frames = [_current_layout(spark, p.strftime("%Y-%m"), p) for p in pickups]
        df = frames[0]
        for f in frames[1:]:
            df = df.union(f)
        staged = tmp_path / f"staged-{name}"
        df.coalesce(1).write.parquet(str(staged))
        part = next(staged.glob("part-*.parquet"))
        shutil.copy(part, folder / f"{config.TRIPS_TABLE}.{name}.parquet")

    arrive("a", [datetime(2025, 2, 1, 8, 5), datetime(2025, 2, 1, 8, 20)])
    streams.stream_windowed_zone_counts(spark, files, out, ck, lateness="1 hour")
    arrive("b", [datetime(2025, 2, 3, 9, 0)])
    streams.stream_windowed_zone_counts(spark, files, out, ck, lateness="1 hour")
    arrive("c", [datetime(2025, 2, 1, 8, 30), datetime(2025, 2, 5, 9, 0)])
    streams.stream_windowed_zone_counts(spark, files, out, ck, lateness="1 hour")
    rows = spark.read.parquet(out).where(F.col("window_start") == datetime(2025, 2, 1, 8, 0)).collect()
    assert [r.trip_count for r in rows] == [2]


def test_hourly_metrics_stream_merges_late_files_into_the_days_they_touch(spark, small_dir, tmp_path):
    from demandlake.streaming.queries import HOURLY_MEASURES

    files = _arrivals(small_dir, tmp_path / "arrivals")
    out, ck = str(tmp_path / "hourly"), str(tmp_path / "ck")
    streams.stream_zone_hourly_metrics(spark, files, out, ck)
    shutil.copy(f"{small_dir}/{config.TRIPS_TABLE}.parquet", tmp_path / "arrivals" / f"{config.TRIPS_TABLE}.resent.parquet")
    streams.stream_zone_hourly_metrics(spark, files, out, ck)
    streams.stream_zone_hourly_metrics(spark, files, out, ck)
    got = streams.newest_values(spark, out, gold.HOURLY_KEYS).select(*gold.HOURLY_KEYS, *HOURLY_MEASURES)
    months = sorted(silver.source(small_dir).months_present(spark, ["2024-09", "2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2025-04"]))
    raw = silver.union_months(spark, small_dir, months)
    current = raw.where(F.col("source_month") >= "2024-12")
    batch = gold.build_zone_hourly_metrics(silver.clean(raw.unionByName(current)))
    left, right = normalise(got.collect()), normalise(batch.collect())
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert a[:6] == b[:6] and all(abs(x - y) < 1e-9 * max(1.0, abs(y)) for x, y in zip(a[6:], b[6:]) if x is not None)


def test_a_later_file_adds_a_zone_to_a_stored_day(spark, tmp_path):
    """The second file's zone joins the day's stored zones, and a batch that runs again changes nothing."""
    write = streams._keep_changes(str(tmp_path / "hourly"))
    rows = lambda *r: spark.createDataFrame(r, "pickup_zone_id long, pickup_date date, pickup_hour int, trip_count long")
    day = datetime(2025, 2, 1).date()
    write(rows((10, day, 8, 1), (20, day, 8, 4)), 0)
    for _ in range(2):
        write(rows((30, day, 8, 2), (10, day, 8, 3)), 1)
    got = streams.newest_values(spark, str(tmp_path / "hourly"), ["pickup_zone_id", "pickup_date", "pickup_hour"]).collect()
    assert {r.pickup_zone_id: r.trip_count for r in got} == {10: 3, 20: 4, 30: 2}
