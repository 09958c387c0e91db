"""The report page's figures, computed on Spark from the built aggregate tables.

The ``*_of`` functions take the aggregate tables as DataFrames (for instance read back from the gold
folder); the report-named functions build those tables from the delivered data first. Every result is at
most one row per zone, borough or month, so the ordering steps run over bounded inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators.joins import attach_lookup
from demandlake.operators.ranking import number_small, top_k
from demandlake.plans import gold

SHIFT_COLUMNS = ["pickup_zone_id", "borough", "zone_name", "avg_daily_trips_before", "avg_daily_trips_after", "pct_change"]


def overall_shift_of(shift: DataFrame) -> DataFrame:
    """One row: the zone averages summed before and after, and the % change rounded half to even.

    Every row counts, including zones with no borough and rows repeated by a repeated lookup id.
    """
    totals = shift.agg(
        F.coalesce(F.sum("avg_daily_trips_before"), F.lit(0.0)).alias("total_before"),
        F.coalesce(F.sum("avg_daily_trips_after"), F.lit(0.0)).alias("total_after"),
    )
    change = F.bround(F.try_divide(F.lit(100.0) * (F.col("total_after") - F.col("total_before")), F.col("total_before")), 1)
    return totals.withColumn("pct_change", F.when(F.col("total_before") != 0, change))


def total_fee_revenue_of(fees: DataFrame) -> DataFrame:
    """One row: fee revenue summed over months, NULL months skipped; 0.0 when there is none."""
    return fees.agg(F.coalesce(F.sum("total_cbd_fee_revenue"), F.lit(0.0)).alias("total_cbd_fee_revenue"))


def distinct_boroughs_of(shift: DataFrame) -> DataFrame:
    """Distinct non-NULL boroughs, exact text, numbered in code-point order."""
    names = shift.select("borough").where(F.col("borough").isNotNull()).distinct()
    return number_small(names, [F.col("borough").asc()])


def filter_shift_of(shift: DataFrame, boroughs: Sequence[str] | None = None, min_baseline: float = 5) -> DataFrame:
    """Zones of the chosen boroughs (default: every non-NULL borough) with a before average >= minimum."""
    if not 0 <= min_baseline <= 50:
        raise ValueError("min_baseline must lie between 0 and 50")
    in_boroughs = F.col("borough").isNotNull() if boroughs is None else F.col("borough").isin(list(boroughs))
    return shift.where(in_boroughs & (F.col("avg_daily_trips_before") >= F.lit(float(min_baseline)))).select(
        *SHIFT_COLUMNS
    )


def top_losses_of(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest % changes, NULLs last, ties by zone id then zone name. The sign is not checked."""
    order = [F.col("pct_change").asc_nulls_last(), F.col("pickup_zone_id").asc(), F.col("zone_name").asc_nulls_last()]
    return top_k(filtered.select(*SHIFT_COLUMNS), order, k)


def top_gains_of(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest % changes, NULLs last, ties by zone id then zone name. The sign is not checked."""
    order = [F.col("pct_change").desc_nulls_last(), F.col("pickup_zone_id").asc(), F.col("zone_name").asc_nulls_last()]
    return top_k(filtered.select(*SHIFT_COLUMNS), order, k)


def borough_mean_change_of(filtered: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded zone % changes per borough, ascending with NULL last."""
    means = filtered.groupBy("borough").agg(F.avg("pct_change").alias("mean_pct_change"))
    return number_small(means, [F.col("mean_pct_change").asc_nulls_last(), F.col("borough").asc()])


def monthly_fee_series_of(fees: DataFrame) -> DataFrame:
    """Fee revenue and share charged per month, numbered in calendar order for charting."""
    series = fees.select("pickup_year_month", "total_cbd_fee_revenue", "pct_trips_charged_cbd_fee")
    return number_small(series, [F.col("pickup_year_month").asc()])


def dashboard_report_of(
    shift: DataFrame, fees: DataFrame, boroughs: Sequence[str] | None = None, min_baseline: float = 5, k: int = 10
) -> DataFrame:
    """Every figure of the report page as one long table: (figure, position, label, value).

    Figures: the citywide before/after totals and change, total fee revenue, the monthly fee revenue and
    share series, the filtered losers and gainers, and the borough means.
    """
    filtered = filter_shift_of(shift, boroughs, min_baseline)
    overall = overall_shift_of(shift)
    label = F.lit(None).cast("string")
    none_pos = F.lit(None).cast("int")
    parts = [
        overall.select(F.lit("total_before").alias("figure"), none_pos.alias("position"), label.alias("label"), F.col("total_before").alias("value")),
        overall.select(F.lit("total_after"), none_pos, label, F.col("total_after")),
        overall.select(F.lit("pct_change_citywide"), none_pos, label, F.col("pct_change")),
        total_fee_revenue_of(fees).select(F.lit("total_cbd_fee_revenue"), none_pos, label, F.col("total_cbd_fee_revenue")),
    ]
    series = monthly_fee_series_of(fees)
    parts.append(series.select(F.lit("monthly_fee_revenue"), "position", "pickup_year_month", "total_cbd_fee_revenue"))
    parts.append(series.select(F.lit("monthly_share_charged"), "position", "pickup_year_month", "pct_trips_charged_cbd_fee"))
    parts.append(top_losses_of(filtered, k).select(F.lit("top_loss"), "position", "zone_name", "pct_change"))
    parts.append(top_gains_of(filtered, k).select(F.lit("top_gain"), "position", "zone_name", "pct_change"))
    parts.append(borough_mean_change_of(filtered).select(F.lit("borough_mean_change"), "position", "borough", "mean_pct_change"))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def borough_month_report_of(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per mile by borough and month, by borough, by month and in total.

    ``hourly`` is the zone-hour table. A zone that the lookup gives several boroughs counts in each of them,
    but once in the levels that are not split by borough.
    """
    by_zone = hourly.groupBy("pickup_zone_id", "pickup_year_month").agg(
        F.sum("trip_count").alias("trips"),
        F.sum("total_revenue").alias("revenue"),
        F.sum(F.col("avg_fare_per_mile") * F.col("trip_count")).alias("fares"),
        F.sum(F.when(F.col("avg_fare_per_mile").isNotNull(), F.col("trip_count"))).alias("with_fare"),
    )
    by_borough = attach_lookup(by_zone, zones, "pickup_zone_id", "LocationID", {"Borough": "borough"}).distinct()
    figures = [
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("fares"), F.sum("with_fare")).alias("avg_fare_per_mile"),
    ]
    levels = {
        "borough_month": by_borough.groupBy("borough", "pickup_year_month"),
        "borough": by_borough.groupBy("borough"),
        "month": by_zone.groupBy("pickup_year_month"),
        "total": by_zone.groupBy(),
    }
    out = None
    for level, groups in levels.items():
        part = groups.agg(*figures).withColumn("level", F.lit(level))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select("level", "borough", "pickup_year_month", "trip_count", "total_revenue", "avg_fare_per_mile")


# ---------------------------------------------------------------------------------------------------
# Queries over the delivered tables.


def _shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.demand_shift_by_zone(spark, data_dir)


def overall_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide average daily trips before and after, summed over zones, and the % change."""
    return overall_shift_of(_shift(spark, data_dir))


def total_fee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toll-zone fee revenue over all months since the policy start."""
    return total_fee_revenue_of(gold.monthly_fee_summary(spark, data_dir))


def distinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boroughs present in the demand-shift table, sorted, as offered for filtering."""
    return distinct_boroughs_of(_shift(spark, data_dir))


def filter_shift(
    spark: SparkSession, data_dir: str, boroughs: Sequence[str] | None = None, min_baseline: float = 5
) -> DataFrame:
    """Zones of chosen boroughs whose baseline demand before the policy start reaches a minimum."""
    return filter_shift_of(_shift(spark, data_dir), boroughs, min_baseline)


def top_losses(
    spark: SparkSession, data_dir: str, boroughs: Sequence[str] | None = None, min_baseline: float = 5, k: int = 10
) -> DataFrame:
    """The ``k`` zones with the lowest % change in daily demand among the filtered zones."""
    return top_losses_of(filter_shift(spark, data_dir, boroughs, min_baseline), k)


def top_gains(
    spark: SparkSession, data_dir: str, boroughs: Sequence[str] | None = None, min_baseline: float = 5, k: int = 10
) -> DataFrame:
    """The ``k`` zones with the highest % change in daily demand among the filtered zones."""
    return top_gains_of(filter_shift(spark, data_dir, boroughs, min_baseline), k)


def borough_mean_change(
    spark: SparkSession, data_dir: str, boroughs: Sequence[str] | None = None, min_baseline: float = 5
) -> DataFrame:
    """Unweighted mean % change of zone demand per borough, among the filtered zones."""
    return borough_mean_change_of(filter_shift(spark, data_dir, boroughs, min_baseline))


def monthly_fee_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee revenue and share of trips charged, month by month in calendar order."""
    return monthly_fee_series_of(gold.monthly_fee_summary(spark, data_dir))
