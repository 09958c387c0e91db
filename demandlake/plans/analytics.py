"""Further views of the policy's effect: other keys for the before/after comparison, fee uptake by zone
and hour, the citywide daily series, payment mix, tip rates, ranked and rolling views, exact and
approximate distributions, and sampling.

Every query reads the clean trips of the default months (or those given) and returns a lazy DataFrame.
Aggregations run as partial/final hash aggregates, so hot zones collapse inside each task before the
shuffle; window functions only ever run over pre-aggregated rows (one per zone and day, or zone and hour).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake import config
from demandlake.functions.calendar import day_of_week, month_key_index
from demandlake.functions.numeric import pct_change, ratio, share_pct
from demandlake.operators import compare
from demandlake.operators.joins import attach_lookup, bounded_broadcast
from demandlake.operators.percentiles import approx_percentiles, exact_percentiles
from demandlake.operators.ranking import first_k_per_group
from demandlake.plans import gold
from demandlake.plans.silver import clean_trips_of
from demandlake.sources.trips import resolve_months

FLAG = "is_post_congestion_pricing"
BEFORE, AFTER, CHANGE = "avg_daily_trips_before", "avg_daily_trips_after", "pct_change"


def _clean(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    return clean_trips_of(spark, data_dir, months)


def period_days(months: Sequence[str], start: date = config.POLICY_START) -> tuple[int, int]:
    """Calendar days of the listed months before ``start`` and from ``start`` on."""
    before = after = 0
    for m in sorted(set(months)):
        year, month = int(m[:4]), int(m[5:7])
        first = date(year, month, 1)
        nxt = date(year + month // 12, month % 12 + 1, 1)
        for offset in range((nxt - first).days):
            if first + timedelta(days=offset) < start:
                before += 1
            else:
                after += 1
    return before, after


def _period_totals(counts: DataFrame, column: str) -> DataFrame:
    """Sum of ``column`` per period, broadcast: grouping by the boolean flag bounds it to two rows."""
    return F.broadcast(counts.groupBy(FLAG).agg(F.sum(column).alias("_total")))


# --- before/after comparisons on other keys ----------------------------------------------------------


def calendar_demand_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone: trips per calendar day of each period, days without trips counted as zero."""
    days_before, days_after = period_days(resolve_months(months))
    return compare.per_calendar_day_shift(_clean(spark, data_dir, months), ["pickup_zone_id"], days_before, days_after)


def borough_demand_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per borough: mean daily trips before and after, weighted by volume, and the % change.

    Trips are first counted per zone and day; the lookup is joined to those counts (a repeated id counts
    the zone's trips under each of its rows), then summed per borough and day.
    """
    zone_days = compare.daily_totals(_clean(spark, data_dir, months), ["pickup_zone_id"])
    named = attach_lookup(zone_days, gold.zones(spark, data_dir), "pickup_zone_id", "LocationID", {"Borough": "borough"})
    borough_days = named.groupBy("borough", "pickup_date", FLAG).agg(F.sum("daily_trip_count").alias("daily_trip_count"))
    return compare.period_shift(borough_days, ["borough"])


def od_pair_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per directed (pickup, dropoff) zone pair: mean daily trips before and after, and the % change."""
    daily = compare.daily_totals(_clean(spark, data_dir, months), ["pickup_zone_id", "dropoff_zone_id"])
    return compare.period_shift(daily, ["pickup_zone_id", "dropoff_zone_id"])


def hourly_profile_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Citywide trips per hour of day per active day, before and after, and the % change."""
    clean = _clean(spark, data_dir, months)
    per_day_hour = clean.groupBy("pickup_date", FLAG, "pickup_hour").agg(F.count(F.lit(1)).alias("_n"))
    active = per_day_hour.groupBy(FLAG).agg(F.count_distinct("pickup_date").alias("_days"))
    per_hour = per_day_hour.groupBy("pickup_hour", FLAG).agg(F.sum("_n").alias("_trips"))
    joined = per_hour.join(F.broadcast(active), FLAG)  # at most two rows: one per period
    mean = F.col("_trips") / F.col("_days")
    out = joined.groupBy("pickup_hour").agg(
        F.coalesce(F.sum(F.when(~F.col(FLAG), mean)), F.lit(0.0)).alias(BEFORE),
        F.coalesce(F.sum(F.when(F.col(FLAG), mean)), F.lit(0.0)).alias(AFTER),
    )
    return out.withColumn(CHANGE, pct_change(BEFORE, AFTER))


def weekday_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Citywide trips per weekday, averaged over the active dates of that weekday, before and after."""
    clean = _clean(spark, data_dir, months)
    per_day = clean.groupBy("pickup_date", FLAG).agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_day.withColumn("day_of_week", day_of_week("pickup_date"))
    per_dow = per_day.groupBy("day_of_week", FLAG).agg((F.sum("_n") / F.count(F.lit(1))).alias("_mean"))
    out = per_dow.groupBy("day_of_week").agg(
        F.coalesce(F.sum(F.when(~F.col(FLAG), F.col("_mean"))), F.lit(0.0)).alias(BEFORE),
        F.coalesce(F.sum(F.when(F.col(FLAG), F.col("_mean"))), F.lit(0.0)).alias(AFTER),
    )
    return out.withColumn(CHANGE, pct_change(BEFORE, AFTER))


def zone_revenue_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone: mean daily revenue before and after (over days with trips), and the % change."""
    daily = compare.daily_totals(
        _clean(spark, data_dir, months), ["pickup_zone_id"], value=F.col("total_amount"), name="daily_revenue"
    )
    return compare.period_shift(
        daily, ["pickup_zone_id"], value="daily_revenue", before="avg_daily_revenue_before", after="avg_daily_revenue_after"
    )


def fare_per_mile_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone: trips and mean fare per mile (a mean of ratios) before and after, and the gap."""
    clean = _clean(spark, data_dir, months)
    r = ratio("fare_amount", "trip_distance")
    out = clean.groupBy("pickup_zone_id").agg(
        F.count_if(~F.col(FLAG)).alias("trips_before"),
        F.count_if(F.col(FLAG)).alias("trips_after"),
        F.avg(F.when(~F.col(FLAG), r)).alias("fare_per_mile_before"),
        F.avg(F.when(F.col(FLAG), r)).alias("fare_per_mile_after"),
    )
    return out.withColumn("difference", F.col("fare_per_mile_after") - F.col("fare_per_mile_before"))


# --- fee uptake, daily series and mixes ---------------------------------------------------------------


def cbd_fee_by_zone(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone since the policy start: trips, trips charged the fee, revenue, share charged."""
    return gold.fee_uptake(gold.after_policy(_clean(spark, data_dir, months)), ["pickup_zone_id"])


def cbd_fee_by_hour(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per hour of day since the policy start: trips, trips charged the fee, revenue, share charged."""
    return gold.fee_uptake(gold.after_policy(_clean(spark, data_dir, months)), ["pickup_hour"])


def daily_citywide_trips(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Citywide daily trips, revenue and fee revenue across the whole window."""
    return _clean(spark, data_dir, months).groupBy("pickup_date", FLAG).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("cbd_congestion_fee").alias("cbd_fee_revenue"),
    )


def payment_mix_by_period(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Share of each period's trips by payment type (NULL is its own type)."""
    counts = _clean(spark, data_dir, months).groupBy(FLAG, "payment_type").agg(F.count(F.lit(1)).alias("trip_count"))
    with_total = counts.join(_period_totals(counts, "trip_count"), FLAG)
    return with_total.select(FLAG, "payment_type", "trip_count", share_pct("trip_count", "_total").alias("pct_of_period"))


def tip_rate_by_borough(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Tip as a share of fare for card trips, per pickup borough and period (a ratio of sums)."""
    card = _clean(spark, data_dir, months).where(F.col("payment_type") == 1)
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull()
    per_zone = card.groupBy("pickup_zone_id", FLAG).agg(
        F.count(F.lit(1)).alias("_trips"),
        F.count_if(both).alias("_both"),
        F.sum(F.when(both, F.col("tip_amount"))).alias("_tip"),
        F.sum(F.when(both, F.col("fare_amount"))).alias("_fare"),
    )
    named = attach_lookup(per_zone, gold.zones(spark, data_dir), "pickup_zone_id", "LocationID", {"Borough": "borough"})
    out = named.groupBy("borough", FLAG).agg(
        F.sum("_trips").cast("bigint").alias("trip_count"),
        F.sum("_both").alias("_both"),
        F.sum("_tip").alias("_tip"),
        F.sum("_fare").alias("_fare"),
    )
    return out.select(
        "borough", FLAG, "trip_count", F.when(F.col("_both") > 0, F.try_divide(F.col("_tip"), F.col("_fare"))).alias("tip_rate")
    )


# --- ranked, rolling and month-over-month views -------------------------------------------------------


def zone_daily_rank(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per date: each zone's trips, its rank (ties share, next rank skipped) and the zones that day."""
    daily = gold.build_daily_zone_counts(_clean(spark, data_dir, months))
    by_day = Window.partitionBy("pickup_date")
    return daily.select(
        "pickup_date",
        "pickup_zone_id",
        "daily_trip_count",
        F.rank().over(by_day.orderBy(F.col("daily_trip_count").desc())).cast("int").alias("daily_rank"),
        F.count(F.lit(1)).over(by_day).alias("zones_that_day"),
    )


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Trailing seven-calendar-day trip totals per pickup zone, and the days with trips among them."""
    daily = gold.build_daily_zone_counts(_clean(spark, data_dir, months))
    day_no = F.unix_date("pickup_date")
    w = Window.partitionBy("pickup_zone_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "pickup_zone_id",
        "pickup_date",
        F.sum("daily_trip_count").over(w).cast("bigint").alias("trips_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_trips_7d"),
    )


def zone_month_growth(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per zone and month: trips, the zone's trips in the calendar month before, and the % change.

    The previous month's count is 0 when the zone had no trips in it, and NULL when that month lies
    before the first requested month.
    """
    listed = resolve_months(months)
    first_index = min(int(m[:4]) * 12 + int(m[5:7]) for m in listed)
    counts = _clean(spark, data_dir, months).groupBy("pickup_zone_id", "pickup_year_month").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    idx = month_key_index("pickup_year_month")
    prev = F.sum("trip_count").over(Window.partitionBy("pickup_zone_id").orderBy(idx).rangeBetween(-1, -1))
    with_prev = counts.withColumn(
        "prev_month_trips", F.when(idx - 1 >= first_index, F.coalesce(prev, F.lit(0)).cast("bigint"))
    )
    growth = F.round(
        F.try_divide(F.lit(100.0) * (F.col("trip_count") - F.col("prev_month_trips")), F.col("prev_month_trips")), 1
    )
    return with_prev.withColumn("pct_change", F.when(F.col("prev_month_trips") > 0, growth))


def top_destinations_by_zone(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, k: int = 3
) -> DataFrame:
    """Per pickup zone and period: the ``k`` most frequent dropoff zones with their share of trips."""
    counts = _clean(spark, data_dir, months).groupBy("pickup_zone_id", FLAG, "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    group = ["pickup_zone_id", FLAG]
    counts = counts.withColumn("_total", F.sum("trip_count").over(Window.partitionBy(*group)))
    ranked = first_k_per_group(
        counts, group, [F.col("trip_count").desc(), F.col("dropoff_zone_id").asc()], k, rank_name="destination_rank"
    )
    return ranked.select(
        "pickup_zone_id", FLAG, "destination_rank", "dropoff_zone_id", "trip_count",
        (F.col("trip_count") / F.col("_total")).alias("share"),
    )


def peak_hour_by_zone(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone and period: the busiest hour (lowest on ties), its trips and all trips."""
    counts = _clean(spark, data_dir, months).groupBy("pickup_zone_id", FLAG, "pickup_hour").agg(
        F.count(F.lit(1)).alias("peak_trips")
    )
    group = ["pickup_zone_id", FLAG]
    counts = counts.withColumn("total_trips", F.sum("peak_trips").over(Window.partitionBy(*group)))
    best = first_k_per_group(counts, group, [F.col("peak_trips").desc(), F.col("pickup_hour").asc()], 1, "_r")
    return best.select("pickup_zone_id", FLAG, F.col("pickup_hour").alias("peak_hour"), "peak_trips", "total_trips")


# --- distributions --------------------------------------------------------------------------------------


def duration_percentiles_by_zone(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Exact median and 90th percentile trip duration per pickup zone and period (input values)."""
    out = exact_percentiles(
        _clean(spark, data_dir, months), ["pickup_zone_id", FLAG], "trip_duration_minutes",
        {"median_minutes": 0.5, "p90_minutes": 0.9}, count_name="trip_count",
    )
    return out.select("pickup_zone_id", FLAG, "trip_count", "median_minutes", "p90_minutes")


def fare_outliers(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, threshold: float = 5.0
) -> DataFrame:
    """Trips whose fare per mile lies more than ``threshold`` median absolute deviations from their
    pickup zone's median fare per mile (zones with a zero deviation are skipped).

    The per-zone statistics (one row per zone) are broadcast back to the trips behind a size check, so
    the trips of a hot zone are never shuffled to a single task.
    """
    trips = _clean(spark, data_dir, months).select(
        "pickup_zone_id", "pickup_datetime", "dropoff_datetime", "fare_amount", "trip_distance",
        ratio("fare_amount", "trip_distance").alias("fare_per_mile"),
    )
    medians = exact_percentiles(trips, ["pickup_zone_id"], "fare_per_mile", {"zone_median": 0.5}).select(
        "pickup_zone_id", "zone_median"
    )
    deviation = trips.join(bounded_broadcast(medians), "pickup_zone_id").withColumn(
        "_dev", F.abs(F.col("fare_per_mile") - F.col("zone_median"))
    )
    mads = exact_percentiles(deviation, ["pickup_zone_id"], "_dev", {"zone_mad": 0.5}).select("pickup_zone_id", "zone_mad")
    flagged = deviation.join(bounded_broadcast(mads), "pickup_zone_id").where(
        (F.col("zone_mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("zone_mad"))
    )
    return flagged.select(
        "pickup_zone_id", "pickup_datetime", "dropoff_datetime", "fare_amount", "trip_distance",
        "fare_per_mile", "zone_median", "zone_mad",
    )


def approx_fare_quantiles_by_zone(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate fare quartiles per pickup zone and period from mergeable sketches."""
    return approx_percentiles(
        _clean(spark, data_dir, months), ["pickup_zone_id", FLAG], "fare_amount",
        {"fare_q25": 0.25, "fare_median": 0.5, "fare_q75": 0.75}, accuracy,
    )


def approx_median_duration_by_zone_hour(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median trip duration per pickup zone, hour of day and period."""
    return approx_percentiles(
        _clean(spark, data_dir, months), ["pickup_zone_id", "pickup_hour", FLAG], "trip_duration_minutes",
        {"median_minutes": 0.5}, accuracy,
    )


def approx_distinct_od_pairs(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, rsd: float = 0.01
) -> DataFrame:
    """Per month: exact trips and a HyperLogLog estimate of distinct directed zone pairs."""
    pair = F.struct("pickup_zone_id", "dropoff_zone_id")
    return _clean(spark, data_dir, months).groupBy("pickup_year_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("distinct_pairs"),
    )


def heavy_hitter_od_pairs(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, support: float = 0.01
) -> DataFrame:
    """Per period: every directed zone pair carrying at least ``support`` of the period's trips.

    Pair counts are exact (a partial/final aggregate over at most zones-squared keys), so every pair at
    or above the support is reported and none below it.
    """
    counts = _clean(spark, data_dir, months).groupBy(FLAG, "pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counts.join(_period_totals(counts, "_n"), FLAG).where(F.col("_n") >= F.lit(support) * F.col("_total")).select(
        FLAG, "pickup_zone_id", "dropoff_zone_id", F.col("_n").cast("double").alias("est_trips")
    )


def sample_trips(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A uniform Bernoulli sample of clean trips: each row kept independently with probability ``fraction``."""
    return _clean(spark, data_dir, months).sample(withReplacement=False, fraction=fraction, seed=seed)


# --- further views -------------------------------------------------------------------------------------


def borough_fee_uptake(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup borough since the policy start: trips, trips charged the fee, revenue and share charged.

    Trips are first reduced to one row per pickup zone; the lookup is joined to those rows (a repeated id
    counts the zone under each of its rows, no match gives a NULL borough) and summed per borough.
    """
    after = gold.after_policy(_clean(spark, data_dir, months))
    charged = F.coalesce(F.col("cbd_congestion_fee") > 0, F.lit(False))
    per_zone = after.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("_trips"), F.count_if(charged).alias("_charged"), F.sum("cbd_congestion_fee").alias("_fee")
    )
    named = attach_lookup(per_zone, gold.zones(spark, data_dir), "pickup_zone_id", "LocationID", {"Borough": "borough"})
    out = named.groupBy("borough").agg(
        F.sum("_trips").cast("bigint").alias("total_trips"),
        F.sum("_charged").cast("bigint").alias("trips_charged_cbd_fee"),
        F.sum("_fee").alias("total_cbd_fee_revenue"),
    )
    return out.withColumn("pct_trips_charged_cbd_fee", share_pct("trips_charged_cbd_fee", "total_trips"))


def dropoff_demand_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per dropoff zone: mean daily arrivals before and after the policy start (over days with arrivals)
    and the % change, since the charge applies to trips into the zone as much as out of it."""
    daily = compare.daily_totals(_clean(spark, data_dir, months), ["dropoff_zone_id"])
    return compare.period_shift(daily, ["dropoff_zone_id"])


def zone_shift_significance(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone: whether the change in daily trips exceeds day-to-day noise.

    Welch's two-sample t statistic on the zone's daily trip counts (days with trips) before and after the
    policy start, with the Welch-Satterthwaite degrees of freedom. ``significant_95`` uses the large-sample
    bound |t| > 1.96; it is NULL when either period has fewer than two days or no spread at all.
    """
    daily = gold.build_daily_zone_counts(_clean(spark, data_dir, months))
    n = F.col("daily_trip_count").cast("double")
    stats = daily.groupBy("pickup_zone_id").agg(
        F.count_if(~F.col(FLAG)).alias("days_before"),
        F.count_if(F.col(FLAG)).alias("days_after"),
        F.avg(F.when(~F.col(FLAG), n)).alias("mean_before"),
        F.avg(F.when(F.col(FLAG), n)).alias("mean_after"),
        F.var_samp(F.when(~F.col(FLAG), n)).alias("_vb"),
        F.var_samp(F.when(F.col(FLAG), n)).alias("_va"),
    )
    se_b = F.col("_vb") / F.col("days_before")
    se_a = F.col("_va") / F.col("days_after")
    spread = se_b + se_a
    usable = (F.col("days_before") >= 2) & (F.col("days_after") >= 2) & (spread > 0)
    t = F.when(usable, (F.col("mean_after") - F.col("mean_before")) / F.sqrt(spread))
    dof = F.when(
        usable,
        spread * spread / (se_b * se_b / (F.col("days_before") - 1) + se_a * se_a / (F.col("days_after") - 1)),
    )
    return stats.select(
        "pickup_zone_id", "days_before", "days_after", "mean_before", "mean_after",
        t.alias("t_stat"), dof.alias("welch_df"), (F.abs(t) > 1.96).alias("significant_95"),
    )
