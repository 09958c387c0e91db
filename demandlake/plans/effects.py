"""Where the toll applies, whether demand moved, and how far the result rests on the cleaning rules.

Every query scans the trips once and combines them to counts per zone and day before anything else, so what
follows works on rows whose number depends on zones and days, not on trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake import config
from demandlake.functions.calendar import period_flag
from demandlake.functions.numeric import pct_change
from demandlake.operators import compare, quality
from demandlake.plans import gold
from demandlake.plans.silver import clean, clean_trips_of, raw_trips, trip_rules
from demandlake.sources import fs
from demandlake.sources.trips import resolve_months

FLAG = "is_post_congestion_pricing"
BEFORE, AFTER = "avg_daily_trips_before", "avg_daily_trips_after"
AIRPORT_RATE_CODE = 2


def zone_hour_fee_share(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Share of trips charged the toll-zone fee per pickup zone and hour of day since the policy start."""
    uptake = gold.fee_uptake(gold.after_policy(clean_trips_of(spark, data_dir, months)), ["pickup_zone_id", "pickup_hour"])
    return uptake.drop("total_cbd_fee_revenue")


def airport_trip_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Average daily airport trips per pickup zone before and after the policy start.

    Airport trips have the airport rate code or an airport fee other than zero.
    """
    airport = (F.col("rate_code_id") == AIRPORT_RATE_CODE) | (F.col("airport_fee") != 0)
    daily = compare.daily_totals(clean(raw_trips(spark, data_dir, months).where(airport)), ["pickup_zone_id"])
    shift = compare.period_shift(daily, ["pickup_zone_id"], extra=[F.sum("daily_trip_count").alias("airport_trips")])
    return shift.select("pickup_zone_id", "airport_trips", BEFORE, AFTER, "pct_change")


def rule_effect_on_shift(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """The citywide before/after comparison with each validity rule left out in turn.

    A trip that breaks one rule counts only where that rule is left out; one that breaks none counts
    everywhere. Trips without a pickup zone id add to the kept rows but to no zone's average.
    """
    rules = trip_rules()
    variants = F.array(F.lit("none"), *map(F.lit, rules))
    failed = raw_trips(spark, data_dir, months).select(
        "pickup_zone_id", F.to_date("pickup_datetime").alias("day"), quality.failed_rules(rules).alias("failed")
    )
    counted = failed.where(F.size("failed") <= 1).groupBy("failed", "pickup_zone_id", "day").agg(F.count(F.lit(1)).alias("n"))
    counts_for = F.when(F.size("failed") == 0, variants).otherwise(F.col("failed"))
    daily = counted.select(F.explode(counts_for).alias("rule_left_out"), "pickup_zone_id", "day", "n")
    daily = daily.groupBy("rule_left_out", "pickup_zone_id", "day").agg(F.sum("n").alias("daily_trip_count"))
    zones = compare.period_shift(
        daily.withColumn(FLAG, period_flag(F.col("day"), config.POLICY_START)),
        ["rule_left_out", "pickup_zone_id"],
        extra=[F.sum("daily_trip_count").alias("kept_rows")],
    )
    has_zone = F.col("pickup_zone_id").isNotNull()
    none = spark.range(1).select(F.explode(variants).alias("rule_left_out"))
    every = zones.select("rule_left_out", "kept_rows", F.when(has_zone, F.col(BEFORE)).alias("b"), F.when(has_zone, F.col(AFTER)).alias("a"))
    every = every.unionByName(none, allowMissingColumns=True)
    totals = every.groupBy("rule_left_out").agg(
        F.coalesce(F.sum("kept_rows"), F.lit(0)).alias("kept_rows"),
        F.coalesce(F.sum("b"), F.lit(0.0)).alias("total_before"),
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("total_after"),
    )
    return totals.withColumn("pct_change", pct_change("total_before", "total_after", half_even=True))


def toll_area_displacement(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Demand change of trips within, into, out of and outside the toll area, also net of the change outside.

    A zone belongs to the area if most trips that stay inside it are charged the fee.
    """
    fee = F.when(F.col(FLAG), F.col("cbd_congestion_fee"))
    trips = clean_trips_of(spark, data_dir, months).groupBy("pickup_zone_id", "dropoff_zone_id", "pickup_date", FLAG)
    pairs = fs.cut_lineage(trips.agg(F.count(F.lit(1)).alias("n"), F.count_if(fee > 0).alias("charged"), F.count(fee).alias("with_fee")))
    inside = pairs.where("pickup_zone_id = dropoff_zone_id").groupBy("pickup_zone_id").agg(F.sum("charged").alias("c"), F.sum("with_fee").alias("w"))
    # At most one row per zone, and the cleaning rules bound the zone ids.
    tolled = inside.where("2 * c > w").select(F.col("pickup_zone_id").alias("zone"))
    start = F.broadcast(tolled.select(F.col("zone").alias("from_zone")))
    end = F.broadcast(tolled.select(F.col("zone").alias("to_zone")))
    marked = pairs.join(start, F.col("pickup_zone_id") == F.col("from_zone"), "left").join(end, F.col("dropoff_zone_id") == F.col("to_zone"), "left")
    leaves, enters = F.col("from_zone").isNotNull(), F.col("to_zone").isNotNull()
    flow = F.when(leaves & enters, "within").when(enters, "into").when(leaves, "out_of").otherwise("outside")
    daily = marked.groupBy(flow.alias("flow"), "pickup_date", FLAG).agg(F.sum("n").alias("daily_trip_count"))
    shift = compare.period_shift(daily, ["flow"])
    growth = F.try_divide(F.col(AFTER), F.col(BEFORE))
    outside = F.max(F.when(F.col("flow") == "outside", growth)).over(Window.partitionBy())  # over four rows
    return shift.withColumn("net_pct_change", F.round(100 * (F.try_divide(growth, outside) - 1), 1))


def demand_break_date(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Per pickup zone, the date that best splits its daily trips into two levels.

    The series runs from the first to the last day of the listed months, with 0 on days without trips.
    With n1 and n2 days and sums s1 and s2 on either side, a split lowers the squared error by
    (s1 n2 - s2 n1)^2 / (n1 n2 (n1 + n2)). Numerator and denominator are whole numbers, so equally good
    dates compare as equal, and the earliest wins.
    """
    listed = resolve_months(months)
    first = F.to_date(F.lit(f"{min(listed)}-01"))
    last = F.last_day(F.to_date(F.lit(f"{max(listed)}-01")))
    daily = compare.daily_totals(clean_trips_of(spark, data_dir, months), ["pickup_zone_id"])
    # Each zone's days as one array: as many entries as the months have days.
    found = F.map_from_entries(F.collect_list(F.struct("pickup_date", "daily_trip_count")))
    series = daily.groupBy("pickup_zone_id").agg(found.alias("found")).select("pickup_zone_id", "found", F.explode(F.sequence(first, last)).alias("day"))
    series = series.select("pickup_zone_id", "day", F.coalesce(F.try_element_at("found", F.col("day")), F.lit(0)).alias("n"))
    zone = Window.partitionBy("pickup_zone_id")
    s1 = F.sum("n").over(zone.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).cast("double")
    split = series.select(
        "pickup_zone_id",
        "day",
        F.date_diff("day", first).cast("double").alias("n1"),
        F.date_diff(F.date_add(last, 1), "day").cast("double").alias("n2"),
        s1.alias("s1"),
        F.sum("n").over(zone).cast("double").alias("s"),
        F.sum(F.col("n") * F.col("n")).over(zone).cast("double").alias("squares"),
    ).where("n1 > 0")
    apart = F.col("s1") * F.col("n2") - (F.col("s") - F.col("s1")) * F.col("n1")
    gain = apart * apart / (F.col("n1") * F.col("n2"))
    best = split.groupBy("pickup_zone_id").agg(F.max(F.struct(gain.alias("gain"), "n2", "n1", "day", "s1", "s", "squares")).alias("b")).select("pickup_zone_id", "b.*")
    spread = (F.col("n1") + F.col("n2")) * F.col("squares") - F.col("s") * F.col("s")
    return best.select(
        "pickup_zone_id",
        F.col("day").alias("break_date"),
        F.date_diff("day", F.lit(config.POLICY_START)).alias("days_from_start"),
        (F.col("s1") / F.col("n1")).alias("mean_before"),
        ((F.col("s") - F.col("s1")) / F.col("n2")).alias("mean_after"),
        F.try_divide(F.col("gain"), spread).alias("explained_share"),
    )
