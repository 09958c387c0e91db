"""Report figures: citywide change, fee totals, filtering, top-k ordering and borough means."""

from __future__ import annotations

from pyspark.sql import types as T

from demandlake.jobs import queries
from demandlake.plans import report

SHIFT = T.StructType(
    [
        T.StructField("pickup_zone_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("avg_daily_trips_before", T.DoubleType()),
        T.StructField("avg_daily_trips_after", T.DoubleType()),
        T.StructField("pct_change", T.DoubleType()),
    ]
)
FEES = T.StructType(
    [
        T.StructField("pickup_year_month", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("trips_charged_cbd_fee", T.LongType()),
        T.StructField("total_cbd_fee_revenue", T.DoubleType()),
        T.StructField("pct_trips_charged_cbd_fee", T.DoubleType()),
    ]
)


def shift(spark, rows):
    return spark.createDataFrame(rows, SHIFT)


def test_overall_change_rounds_half_to_even(spark):
    df = shift(spark, [(1, "A", "a", 10.0, 10.0, 0.0), (2, "A", "b", 6.0, 7.0, 16.7)])
    r = report.overall_shift_of(df).first()
    assert (r.total_before, r.total_after, r.pct_change) == (16.0, 17.0, 6.2)


def test_overall_change_with_zero_baseline_is_null(spark):
    r = report.overall_shift_of(shift(spark, [(1, "A", "a", 0.0, 1.0, None)])).first()
    assert r.pct_change is None


def test_overall_with_no_rows(spark):
    r = report.overall_shift_of(shift(spark, [])).first()
    assert (r.total_before, r.total_after, r.pct_change) == (0.0, 0.0, None)


def test_overall_counts_zones_without_borough(spark):
    df = shift(spark, [(1, None, None, 4.0, 2.0, -50.0), (2, "A", "b", 4.0, 4.0, 0.0)])
    assert report.overall_shift_of(df).first().total_before == 8.0
    filtered = report.filter_shift_of(df, min_baseline=0)
    assert [r.pickup_zone_id for r in filtered.collect()] == [2]


def test_borough_mean_is_unweighted(spark):
    df = shift(spark, [(1, "A", "a", 100.0, 200.0, 100.0), (2, "A", "b", 5.0, 2.5, -50.0)])
    rows = report.borough_mean_change_of(df).collect()
    assert [(r.position, r.borough, r.mean_pct_change) for r in rows] == [(1, "A", 25.0)]


def test_top_lists_put_nulls_last_and_break_ties_by_zone(spark):
    df = shift(
        spark,
        [
            (5, "A", "e", 2.0, 1.0, -50.0),
            (3, "A", "c", 2.0, 1.0, -50.0),
            (9, "A", "n", 0.0, 3.0, None),
            (4, "A", "d", 2.0, 4.0, 100.0),
        ],
    )
    losses = [(r.position, r.pickup_zone_id) for r in report.top_losses_of(df, k=10).collect()]
    gains = [(r.position, r.pickup_zone_id) for r in report.top_gains_of(df, k=3).collect()]
    assert losses == [(1, 3), (2, 5), (3, 4), (4, 9)]
    assert gains == [(1, 4), (2, 3), (3, 5)]


def test_filter_keeps_listed_boroughs_above_the_baseline(spark):
    df = shift(spark, [(1, "A", "a", 5.0, 5.0, 0.0), (2, "B", "b", 6.0, 6.0, 0.0), (3, "A ", "c", 9.0, 9.0, 0.0), (4, "A", "d", 4.9, 1.0, -79.6)])
    kept = report.filter_shift_of(df, boroughs=["A"], min_baseline=5)
    assert [r.pickup_zone_id for r in kept.collect()] == [1]


def test_filter_rejects_a_baseline_out_of_range(spark):
    import pytest

    with pytest.raises(ValueError):
        report.filter_shift_of(shift(spark, []), min_baseline=60)


def test_distinct_boroughs_compare_text_exactly(spark):
    df = shift(spark, [(1, "Queens", "a", 1.0, 1.0, 0.0), (2, "Queens ", "b", 1.0, 1.0, 0.0), (3, None, "c", 1.0, 1.0, 0.0), (4, "Bronx", "d", 1.0, 1.0, 0.0)])
    assert [(r.position, r.borough) for r in report.distinct_boroughs_of(df).collect()] == [(1, "Bronx"), (2, "Queens"), (3, "Queens ")]


def test_total_fee_revenue_skips_nulls_and_defaults_to_zero(spark):
    fees = spark.createDataFrame([("2025-01", 3, 2, 1.5, 66.7), ("2025-02", 1, 0, None, 0.0)], FEES)
    assert report.total_fee_revenue_of(fees).first().total_cbd_fee_revenue == 1.5
    assert report.total_fee_revenue_of(spark.createDataFrame([], FEES)).first().total_cbd_fee_revenue == 0.0


def test_fee_series_is_in_month_order(spark):
    fees = spark.createDataFrame([("2025-03", 1, 1, 0.75, 100.0), ("2025-01", 3, 2, 1.5, 66.7)], FEES)
    rows = report.monthly_fee_series_of(fees).collect()
    assert [(r.position, r.pickup_year_month) for r in rows] == [(1, "2025-01"), (2, "2025-03")]


def test_dashboard_report_values(spark):
    zones = shift(spark, [(7, "North", "Mill", 20.0, 15.0, -25.0), (8, "South", "Quay", 30.0, 36.0, 20.0), (9, "South", "Pier", 2.0, 1.0, -50.0)])
    fees = spark.createDataFrame([("2025-02", 8, 6, 4.5, 75.0), ("2025-01", 4, 1, 0.75, 25.0)], FEES)
    rows = {(r.figure, r.position, r.label, r.value) for r in report.dashboard_report_of(zones, fees).collect()}
    assert rows == {
        ("total_before", None, None, 52.0),
        ("total_after", None, None, 52.0),
        ("pct_change_citywide", None, None, 0.0),
        ("total_cbd_fee_revenue", None, None, 5.25),
        ("monthly_fee_revenue", 1, "2025-01", 0.75),
        ("monthly_fee_revenue", 2, "2025-02", 4.5),
        ("monthly_share_charged", 1, "2025-01", 25.0),
        ("monthly_share_charged", 2, "2025-02", 75.0),
        ("top_loss", 1, "Mill", -25.0),
        ("top_loss", 2, "Quay", 20.0),
        ("top_gain", 1, "Quay", 20.0),
        ("top_gain", 2, "Mill", -25.0),
        ("borough_mean_change", 1, "North", -25.0),
        ("borough_mean_change", 2, "South", 20.0),
    }


def test_dashboard_report_reads_stored_tables_only(spark, small_dir):
    files = queries.dashboard_report(spark, small_dir).inputFiles()
    assert files and all("/gold/" in f for f in files)
