"""Stored summaries of fares per zone and month, which answer for any span of months without reading trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.sources import fs
from demandlake.sources.lake import write_counted

#: Keeps the rank of a quantile within 0.2 % of the trips, in at most some 50 kB a zone and month.
_SKETCH_SIZE = 2000

_QUARTILES = {"fare_q25": 0.25, "fare_median": 0.5, "fare_q75": 0.75}


def write_fare_summaries(clean: DataFrame, path: str) -> int:
    """Summarise the fares of ``clean`` per pickup zone and month; replaces the stored months that it holds."""
    fare = F.col("fare_amount")
    summaries = clean.groupBy("pickup_zone_id", "pickup_year_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.isnan(fare)).alias("nan_count"),
        F.kll_sketch_agg_double(F.when(F.isnan(fare), F.lit(float("inf"))).otherwise(fare), _SKETCH_SIZE).alias("fares"),  # sketches leave out NaN
    )
    return write_counted(summaries, path, ["pickup_year_month"], dynamic=True)


def fare_quartiles(spark: SparkSession, path: str, spans: Sequence[tuple[str, str]]) -> DataFrame:
    """Trips and fare quartiles per pickup zone for spans of months (first, last), from the summaries alone.

    Each quartile is a fare that occurs. NaN counts as larger than all others.
    """
    stored = spark.read.parquet(path).withColumn("pickup_year_month", F.col("pickup_year_month").cast("string"))
    months = sorted(n.partition("=")[2] for n in fs.names(spark, path) if "=" in n)
    within = [(m, first, last) for first, last in spans for m in months if first <= m <= last]
    wanted = spark.createDataFrame(within, "pickup_year_month string, first_month string, last_month string")
    merged = stored.join(F.broadcast(wanted), "pickup_year_month").groupBy("first_month", "last_month", "pickup_zone_id").agg(
        F.sum("trip_count").alias("trip_count"), F.sum("nan_count").alias("nans"), F.kll_merge_agg_double("fares", _SKETCH_SIZE).alias("fares")
    )

    def quartile(share: float) -> Column:
        found = F.kll_sketch_get_quantile_double("fares", F.lit(share))
        among_nan = share * F.col("trip_count") > F.col("trip_count") - F.col("nans")
        return F.when((found == float("inf")) & among_nan, F.lit(float("nan"))).otherwise(found)

    return merged.select("first_month", "last_month", "pickup_zone_id", "trip_count", *(quartile(q).alias(name) for name, q in _QUARTILES.items()))
