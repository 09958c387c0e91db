"""Season- and weather-adjusted shifts, fare summaries, refunds and republished months, on rows made for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake import config
from demandlake.jobs import compact, refresh
from demandlake.jobs.summaries import fare_quartiles, write_fare_summaries
from demandlake.operators.refunds import net_of_refunds
from demandlake.plans.adjusted import season_adjusted_shift_of, weather_adjusted_shift_of
from demandlake.sources.lake import ARRIVAL, HalfReplacedError, Lakehouse, read_clean, read_gold
from demandlake.sources.trips import TripTables
from tests.compare import assert_same_rows
from tests.rows import clean_frame, post_day, raw_frame

START = config.POLICY_START


def test_season_is_taken_out_of_the_shift(spark):
    def trips(*days):
        return clean_frame(spark, *[post_day(d, pickup_zone_id=zone) for zone, d, n in days for _ in range(n)])

    now = trips((1, date(2025, 1, 4), 2), (1, date(2025, 1, 5), 3), (2, date(2025, 1, 6), 1))
    prior = trips((1, date(2024, 1, 4), 4), (1, date(2024, 1, 5), 3), (3, date(2024, 1, 6), 1), (1, date(2023, 12, 1), 4))
    rows = {r[0]: tuple(r)[1:] for r in season_adjusted_shift_of(now, prior).collect()}
    assert rows[1] == (2.0, 3.0, 50.0, 4.0, 3.0, -25.0, 2.0)
    assert rows[2] == (0.0, 1.0, None, 0.0, 0.0, None, None)
    assert rows[3] == (0.0, 0.0, None, 0.0, 1.0, None, None)


def test_weather_adjustment_equals_a_fit_per_zone(spark):
    rng = random.Random(1)
    first, last = date(2024, 12, 1), date(2025, 2, 10)
    days = [first + timedelta(n) for n in range((last - first).days + 1)]
    calendar = [(d, "Feast" if d.day == 25 else rng.choice([None, "", " "]), rng.uniform(-5, 9), rng.uniform(0, 4), rng.choice([0.0, 0.0, 3.0])) for d in days]
    calendar[3] = (calendar[3][0], None, None, 0.0, 0.0)
    frame = spark.createDataFrame(calendar, "day date, holiday string, mean_temp_c double, precipitation_mm double, snowfall_cm double")
    counts = {(zone, d): rng.randint(0, 5) for zone in (1, 2) for d in days}
    trips = clean_frame(spark, *[post_day(d, pickup_zone_id=z) for (z, d), n in counts.items() for _ in range(n)], post_day(date(2025, 3, 1), pickup_zone_id=3))
    rows = {r.pickup_zone_id: r for r in weather_adjusted_shift_of(trips, frame, first, last).collect()}
    known = [c for c in calendar if None not in c[2:]]
    for zone in (1, 2, 3):
        x = np.array([[*(c[0].weekday() == k for k in range(7)), c[1] == "Feast", *c[2:], c[0] >= START] for c in known], float)
        y = np.array([counts.get((zone, c[0]), 0) for c in known], float)
        after = x[:, -1] == 1
        wanted = (len(known), y[~after].mean(), y[after].mean() - y[~after].mean(), np.linalg.lstsq(x, y, rcond=None)[0][-1])
        assert tuple(rows[zone])[1:5] == pytest.approx(wanted, abs=1e-9)
    assert rows[3].adjusted_pct_change is None and rows[1].adjusted_pct_change == pytest.approx(100 * rows[1].adjusted_change / rows[1].avg_before)
    only_before = weather_adjusted_shift_of(trips, frame, first, date(2025, 1, 4)).first()
    assert (only_before.raw_change, only_before.adjusted_change) == (None, None)
    assert weather_adjusted_shift_of(trips, frame.limit(0), first, last).first().day_count == 0


def test_fare_summaries_answer_for_spans_of_months(spark, tmp_path):
    rng, path = random.Random(2), str(tmp_path / "fares")
    fares = {m: [round(rng.lognormvariate(3, 1), 2) for _ in range(4000)] for m in ("2025-01", "2025-02", "2025-03")}
    fares["2025-03"] += [float("nan")] * 5000

    def frame(*months):
        return clean_frame(spark, *[{"fare_amount": f, "pickup_year_month": m} for m in months for f in fares[m]])

    write_fare_summaries(frame(*fares), path)
    fares["2025-02"] = fares["2025-02"][:1000]
    write_fare_summaries(frame("2025-02"), path)  # a corrected month replaces its own summaries only
    for row in fare_quartiles(spark, path, [("2025-01", "2025-01"), ("2025-01", "2025-02"), ("2025-01", "2025-03"), ("2025-03", "2025-03")]).collect():
        values = np.sort([f for m, found in fares.items() if row.first_month <= m <= row.last_month for f in found])
        assert row.trip_count == len(values)
        for share, got in zip((0.25, 0.5, 0.75), row[4:]):
            places = np.flatnonzero(np.isnan(values) if np.isnan(got) else values == got) + 1
            assert len(places) and min(abs(places - share * len(values))) <= 0.01 * len(values) + 1


def test_refunds_cancel_equal_trips_one_to_one(spark):
    def refund(**more):
        return {c: -v for c, v in raw_frame(spark, {}).select(*config.CHARGES).first().asDict().items()} | more

    rows = [{}, {}, {}, refund(), refund(), {"pickup_zone_id": 7, "extra": None}, refund(pickup_zone_id=7, extra=None), refund(pickup_zone_id=8), {"tip_amount": 0.5}]
    found = net_of_refunds(raw_frame(spark, *rows), config.CHARGES, "total_amount").collect()
    assert sorted((r.pickup_zone_id, r.tip_amount, r.total_amount, r.is_refund) for r in found) == [(8, 0.0, -31.69, True), (48, 0.0, 31.69, False), (48, 0.5, 31.69, False)]


def test_a_republished_month_updates_all_tables_without_the_others(spark, small_dir, tmp_path):
    lake, inputs = Lakehouse(str(tmp_path / "lake")), refresh.RawInputs.in_folder(small_dir)
    months = ["2024-11", "2024-12", "2025-01"]
    refresh.full_refresh(spark, inputs, lake, months)
    half = str(tmp_path / f"{config.TRIPS_TABLE}.parquet")
    trips = spark.read.parquet(f"{small_dir}/{config.TRIPS_TABLE}.parquet")
    trips.where("source_month = '2025-01' AND PULocationID < 150").write.parquet(half)
    again = refresh.RawInputs(TripTables((half,)), inputs.zones_path)
    for _ in range(2):
        refresh.refresh_republished_months(spark, again, lake, ["2025-01"])
        left = read_clean(spark, lake).where("pickup_year_month = '2025-01'")
        assert left.count() and left.where("pickup_zone_id >= 150").isEmpty()
        updated = {t: read_gold(spark, lake, t).collect() for t in config.GOLD_TABLES}
    refresh.gold_refresh(spark, lake)
    for table, rows in updated.items():
        built = read_gold(spark, lake, table)
        assert_same_rows(built, rows, built.columns)
    trips.where("source_month = '2025-01'").limit(1).withColumn("fare_amount", trips.fare_amount * 0).write.mode("overwrite").parquet(half)
    refresh.refresh_republished_months(spark, again, lake, ["2025-01"])  # not one clean trip is left
    assert read_clean(spark, lake).where("pickup_year_month = '2025-01'").isEmpty()
    assert read_gold(spark, lake, "monthly_cbd_fee_summary").isEmpty() and read_gold(spark, lake, "zone_hourly_metrics").count() > 0


def test_compaction_keeps_rows_and_lets_zone_filters_skip_data(spark, small_dir, tmp_path, monkeypatch):
    lake = Lakehouse(str(tmp_path / "lake"))
    refresh.silver_refresh(spark, TripTables.in_folder(small_dir), lake, ["2025-01", "2025-02"])
    loads = read_clean(spark, lake).withColumn(ARRIVAL, F.concat(F.lit("load-"), "pickup_date")).repartition("pickup_date").checkpoint()
    loads.write.mode("overwrite").partitionBy("pickup_year_month", ARRIVAL).parquet(lake.clean_path)
    rows = sorted(map(str, read_clean(spark, lake).collect()))
    days = {r[0]: r[1] for r in loads.groupBy("pickup_year_month").agg(F.count_distinct("pickup_date")).collect()}

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):  # while the first month is replaced
        stopped.setattr(compact, "zone_order", lambda: (_ for _ in ()).throw(KeyboardInterrupt()))
        compact.compact_clean_table(spark, lake, target_bytes=20_000)
    with pytest.raises(HalfReplacedError):
        read_clean(spark, lake)
    first = compact.compact_clean_table(spark, lake, target_bytes=20_000)
    assert sorted(map(str, read_clean(spark, lake).collect())) == rows
    assert all(1 < m.files_after < days[m.month] for m in first)
    spread = compact.trip_files(spark, lake).groupBy("file_path").agg(F.max("pickup_zone_id") - F.min("pickup_zone_id"), F.count("*")).collect()
    assert min(r[1] for r in spread) < 140 and max(r[2] for r in spread) < 2 * min(r[2] for r in spread)

    again = compact.compact_clean_table(spark, lake, target_bytes=20_000)
    assert [m.files_before for m in again] == [m.files_after for m in again] == [m.files_after for m in first]
