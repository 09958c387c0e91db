"""The demand change at the policy start, less what the season, the weather and the calendar explain."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import config
from demandlake.functions.numeric import pct_change
from demandlake.plans.silver import clean, clean_trips_of
from demandlake.sources import fs
from demandlake.sources.trips import TripTables


def season_adjusted_shift_of(trips: DataFrame, prior_trips: DataFrame, start: date = config.POLICY_START) -> DataFrame:
    """Per pickup zone of either year: mean trips a day before and after ``start`` and before and after the same date
    a year earlier, over the days with trips; the percent changes; and ``net_ratio``, the change as a factor divided
    by that of the year before (1: the season explains it all)."""
    prior_start = start.replace(year=start.year - 1)
    tagged = [
        df.select("pickup_zone_id", "pickup_date", F.lit(prior).alias("prior"), (F.col("pickup_date") >= F.lit(from_)).alias("after"))
        for df, prior, from_ in ((trips, False, start), (prior_trips, True, prior_start))
    ]
    daily = tagged[0].unionByName(tagged[1]).groupBy("pickup_zone_id", "pickup_date", "prior", "after").agg(F.count(F.lit(1)).alias("n"))

    def mean(prior: bool, after: bool) -> F.Column:
        return F.coalesce(F.avg(F.when((F.col("prior") == prior) & (F.col("after") == after), F.col("n"))), F.lit(0.0))

    means = daily.groupBy("pickup_zone_id").agg(
        mean(False, False).alias("avg_daily_trips_before"),
        mean(False, True).alias("avg_daily_trips_after"),
        mean(True, False).alias("prior_avg_before"),
        mean(True, True).alias("prior_avg_after"),
    )
    before, after, prior_before, prior_after = (F.col(c) for c in means.columns[1:])
    net = F.when((before > 0) & (prior_before > 0) & (prior_after > 0), (after / before) / (prior_after / prior_before))
    return means.select(
        "pickup_zone_id", before, after, pct_change("avg_daily_trips_before", "avg_daily_trips_after").alias("pct_change"),
        prior_before, prior_after, pct_change("prior_avg_before", "prior_avg_after").alias("prior_pct_change"), net.alias("net_ratio"),
    )


WEATHER = ("mean_temp_c", "precipitation_mm", "snowfall_cm")


def step_weights(days: list[date], holidays: list[bool], weather: np.ndarray, start: date) -> np.ndarray | None:
    """What to multiply each day's value with so that the sum is the step at ``start`` in a least-squares fit.

    The fit has a level for each day of the week, one for holidays, a slope for each column of ``weather`` and the
    step. What the others leave unexplained of the step's own 0 and 1 decides its estimate, the same for all series
    over these days. None if they leave nothing, so that the step can't be told from them.
    """
    step = np.array([d >= start for d in days], float)
    others = np.column_stack([np.eye(7)[[d.weekday() for d in days]], np.array(holidays, float), weather])
    others = others / np.maximum(np.abs(others).max(0), 1e-300)
    left = step - others @ np.linalg.lstsq(others, step, rcond=None)[0]
    return left / (left @ left) if left @ left > 1e-9 else None


def weather_adjusted_shift_of(trips: DataFrame, calendar: DataFrame, first: date, last: date, start: date = config.POLICY_START) -> DataFrame:
    """Per pickup zone: the change in daily trips at ``start``, as it is and less what the day of the week, holidays
    and the weather explain.

    Days from ``first`` to ``last`` count if the calendar knows their weather. They are read to the driver, at most
    one row a day; the trips are not.
    """
    counted = calendar.where(F.col("day").between(F.lit(first), F.lit(last))).dropna(subset=list(WEATHER))
    known = sorted(counted.select("day", F.coalesce(F.trim("holiday") != "", F.lit(False)), *WEATHER).collect())
    days = [r[0] for r in known]
    weights = step_weights(days, [r[1] for r in known], np.array([r[2:] for r in known], float), start) if known else None
    rows = [(d, d >= start, None if weights is None else float(w)) for d, w in zip(days, days if weights is None else weights)]
    n_after = sum(after for _, after, _ in rows)
    n_before = len(rows) - n_after
    daily = trips.groupBy("pickup_zone_id", "pickup_date").agg(F.count(F.lit(1)).alias("n"))
    weighted = daily.join(F.broadcast(trips.sparkSession.createDataFrame(rows, "pickup_date date, after boolean, weight double")), "pickup_date", "left")

    def mean(after: bool, n_days: int) -> F.Column:
        total = F.coalesce(F.sum(F.when(F.col("after") == after, F.col("n"))), F.lit(0))
        return total / F.lit(float(n_days)) if n_days else F.lit(None).cast("double")

    step = F.lit(None).cast("double") if weights is None else F.coalesce(F.sum(F.col("n") * F.col("weight")), F.lit(0.0))
    found = weighted.groupBy("pickup_zone_id").agg(
        F.lit(len(rows)).cast("long").alias("day_count"),
        mean(False, n_before).alias("avg_before"),
        mean(True, n_after).alias("_after"),
        step.alias("adjusted_change"),
    )
    return found.select(
        "pickup_zone_id",
        "day_count",
        "avg_before",
        (F.col("_after") - F.col("avg_before")).alias("raw_change"),
        "adjusted_change",
        F.when(F.col("avg_before") != 0, 100 * F.col("adjusted_change") / F.col("avg_before")).alias("adjusted_pct_change"),
    )


# ---------------------------------------------------------------------------------------------------
# Queries over the delivered tables.


def season_adjusted_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's change at the policy start against that of the same months a year earlier."""
    prior = TripTables((fs.join(data_dir, f"{config.PRIOR_TRIPS_TABLE}.parquet"),))
    prior_trips = clean(prior.read(spark, sorted(prior.all_months(spark)), check=False))
    return season_adjusted_shift_of(clean_trips_of(spark, data_dir), prior_trips)


def weather_adjusted_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's change at the policy start that weekdays, holidays and weather do not explain."""
    calendar = spark.read.parquet(fs.join(data_dir, f"{config.CALENDAR_TABLE}.parquet"))
    return weather_adjusted_shift_of(clean_trips_of(spark, data_dir), calendar, date(2024, 10, 1), date(2025, 3, 31))
