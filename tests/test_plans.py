"""Physical-plan properties and invariants: pruning, pushdown, one-pass comparison, no Python in plans."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from demandlake.jobs import refresh
from demandlake.operators import compare
from demandlake.plans import analytics, gold, silver
from demandlake.sources.lake import Lakehouse, read_clean
from demandlake.sources.trips import TripTables
from tests.plans import explain_text


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_scans_read_only_the_columns_they_use(spark, small_dir):
    plan = explain_text(gold.monthly_fee_summary(spark, small_dir))
    for schema in _read_schemas(plan):
        assert "tip_amount" not in schema and "store_and_fwd_flag" not in schema and "total_amount" not in schema


def test_fee_summary_prunes_month_partitions_of_the_clean_table(spark, small_dir, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    refresh.silver_refresh(spark, TripTables.in_folder(small_dir), lake)
    plan = explain_text(gold.build_monthly_fee_summary(read_clean(spark, lake)))
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_year_month", plan)


def test_one_pass_comparison_equals_the_full_outer_join_form(spark, small_dir):
    clean = silver.clean_trips(spark, small_dir)
    daily = compare.daily_totals(clean, ["pickup_zone_id"])
    means = compare.period_means(daily, ["pickup_zone_id"])
    before = means.where(~F.col("is_post_congestion_pricing")).select("pickup_zone_id", F.col("avg_daily_trips").alias("b"))
    after = means.where(F.col("is_post_congestion_pricing")).select("pickup_zone_id", F.col("avg_daily_trips").alias("a"))
    joined = before.join(after, "pickup_zone_id", "full").fillna(0.0, subset=["a", "b"])
    expected = sorted((r.pickup_zone_id, r.b, r.a) for r in joined.collect())
    got = sorted(
        (r.pickup_zone_id, r.avg_daily_trips_before, r.avg_daily_trips_after)
        for r in compare.period_shift(daily, ["pickup_zone_id"]).collect()
    )
    assert got == expected


def test_raw_equals_clean_plus_rejected(spark, small_dir):
    audit = silver.rejection_audit(spark, small_dir).first()
    assert audit.raw_count == silver.union_months(spark, small_dir).count()
    assert audit.clean_count == silver.clean_trips(spark, small_dir).count()
    assert audit.rejected_count == silver.quarantine_rejects(spark, small_dir).count()


def test_month_counts_sum_to_the_clean_rows(spark, small_dir):
    total = gold.clean_month_counts(spark, small_dir).agg(F.sum("row_count")).first()[0]
    assert total == silver.clean_trips(spark, small_dir).count()


def test_no_plan_evaluates_python(spark, small_dir):
    for query in (
        silver.duplicate_trip_report, gold.zone_hourly_metrics, analytics.borough_demand_shift,
        analytics.tip_rate_by_borough, analytics.rolling_7day_zone_trips, analytics.approx_fare_quantiles_by_zone,
    ):
        plan = explain_text(query(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_aggregations_combine_before_the_shuffle(spark, small_dir):
    plan = explain_text(gold.zone_hourly_metrics(spark, small_dir))
    tree = plan.split("\n\n")[0]
    assert re.search(r"HashAggregate[\s\S]*Exchange[\s\S]*HashAggregate", tree)
    assert "partial_count" in plan


def test_borough_join_happens_after_zone_level_aggregation(spark, small_dir):
    plan = explain_text(analytics.borough_demand_shift(spark, small_dir))
    tree = plan.split("\n\n")[0]
    join_at = tree.index("BroadcastHashJoin")
    assert "HashAggregate" in tree[join_at:]  # the zone-day aggregate sits below the join
