"""The zone lookup, read as text exactly as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import config


def read_zone_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every row of the lookup with its four columns as strings, text unchanged.

    A ``.csv`` path is read as headered text with no type inference and no white-space trimming, so
    ``LocationID`` stays text even when it looks like a number and a trailing space on a borough name
    survives. Any other path is read as a table in the format ``fmt`` and cast to strings.
    """
    if path.lower().endswith(".csv"):
        df = (
            spark.read.schema(config.ZONE_SCHEMA)
            .option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True)
            .option("enforceSchema", False)
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in config.ZONE_SCHEMA.fields])


def write_zone_lookup_csv(df: DataFrame, path: str) -> None:
    """Write the lookup as headered text that :func:`read_zone_lookup` reads back unchanged."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", True)
        .csv(path)
    )
