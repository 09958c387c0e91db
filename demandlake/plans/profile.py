"""Profile of every raw monthly file, to spot layout changes, missing values and new fees before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlake import config
from demandlake.operators.conform import conform, union_all
from demandlake.sources.trips import PublishedTrips, TripTables

COLUMNS = [f for f in config.RAW_SCHEMA.fields if f.name != "source_month"]


def _column_values(rows: DataFrame) -> DataFrame:
    """One row per month, column and value of one file layout: the value as text and number, and how often it occurs."""
    delivered = {c.lower() for c in rows.columns}
    held = delivered | {new for old, new in config.RENAMES.items() if old.lower() in delivered}
    raw = conform(rows, config.RAW_SCHEMA, config.RENAMES)
    cells = []
    for field in COLUMNS:
        value, number = F.col(field.name), F.lit(None).cast("double")
        if isinstance(field.dataType, T.NumericType):
            number = value.cast("double")
        if isinstance(field.dataType, T.DoubleType):
            value = number = value + F.lit(0.0)  # turns -0.0 into 0.0
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"), F.lit(field.name in held).alias("in_file"),
                value.cast("string").alias("value"), number.alias("number"),
            )
        )
    cell = raw.select("source_month", F.inline(F.array(*cells)))
    return cell.groupBy("source_month", "column_name", "in_file", "value", "number").agg(F.count(F.lit(1)).alias("copies"))


def profile_files(spark: SparkSession, trips: PublishedTrips) -> DataFrame:
    """Per month and raw column: whether a file has it, rows, NULLs, exact distinct values and numeric extremes.

    Equal values are counted before the shuffle and again after it, so a value that fills a column costs little,
    and no task gathers the values of a whole column.
    """
    months = sorted(trips.all_months(spark))
    values = union_all(_column_values(part.rows(spark, months)) for part in trips.layouts(spark, months))
    whole = values.groupBy("source_month", "column_name", "value", "number").agg(
        F.max("in_file").alias("in_file"), F.sum("copies").alias("copies")
    )
    return whole.groupBy("source_month", "column_name").agg(
        F.max("in_file").alias("in_file"),
        F.sum("copies").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("copies"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def profile_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of every month that the delivered trip tables hold."""
    return profile_files(spark, TripTables.in_folder(data_dir))
