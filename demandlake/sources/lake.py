"""The lakehouse layout (landing, clean and aggregate areas) and its table readers and writers.

Folders are written by Spark's commit protocol, which publishes ``_SUCCESS`` only after every task
committed; a folder without the marker is treated as absent, so a stopped write is never read as complete
and is simply rewritten by the next run.

Batch jobs and streams share the clean and quarantine tables. Both are partitioned by month and then by
``arrival``: the batch jobs' rows, or one micro-batch of the stream. A micro-batch that runs again replaces
its own rows and nobody else's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlake import config
from demandlake.sources import fs
from demandlake.sources.trips import LandingArea


class TableNotBuiltError(FileNotFoundError):
    """A table was asked for before a job finished writing it."""


class HalfReplacedError(RuntimeError):
    """Replacing months of the clean table is under way or was stopped."""


#: Declared, so that a quarantine without a single reject still loads.
QUARANTINE_SCHEMA = T.StructType([*config.RAW_SCHEMA.fields, T.StructField("failed_rules", T.ArrayType(T.StringType()))])


ARRIVAL = "arrival"
BY_BATCH_JOB = "batch"

#: Start of the name of the marker that a month carries in the clean table while its rows are replaced.
REPLACING = "_replacing-"


@dataclass(frozen=True)
class Lakehouse:
    """All tables of one deployment under one root URI (any Hadoop filesystem), stored in one of Spark's file
    formats that keep column types, such as ``parquet`` or ``orc``."""

    root: str
    format: str = "parquet"

    @property
    def landing(self) -> LandingArea:
        return LandingArea(fs.join(self.root, "bronze"), self.format)

    @property
    def clean_path(self) -> str:
        return fs.join(self.root, "silver", config.CLEAN_TABLE)

    @property
    def quarantine_path(self) -> str:
        return fs.join(self.root, "silver", config.QUARANTINE_TABLE)

    @property
    def net_path(self) -> str:
        """Raw trips without the refunded ones, and the refunds that cancel no trip, apart."""
        return fs.join(self.root, "silver", "net_trips")

    def gold_path(self, table: str) -> str:
        return fs.join(self.root, "gold", table)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` while the body runs."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Folders that a task writes to side by side; the rows of any further ones are sorted first.
OPEN_FOLDERS = 64


def folders_side_by_side(spark: SparkSession):
    """Tasks that write a partitioned table in the body keep a file open per folder, instead of first sorting all their
    rows by folder in memory."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS))


def write_counted(
    df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False, fmt: str = "parquet"
) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with folders_side_by_side(df.sparkSession) if partition_by else nullcontext():
        writer.format(fmt).save(path)
    return int(obs.get.get("rows", 0) or 0)


def write_months(df: DataFrame, path: str, month: str, fmt: str, dynamic: bool = False) -> int:
    """Replace a monthly table, or with ``dynamic`` only the batch jobs' rows of the months in ``df``."""
    return write_counted(df.withColumn(ARRIVAL, F.lit(BY_BATCH_JOB)), path, [month, ARRIVAL], dynamic, fmt)


def streamed_months(spark: SparkSession, lake: Lakehouse, months: Iterable[str]) -> list[str]:
    """Those of ``months`` for which the clean table holds rows that a stream added."""
    own = f"{ARRIVAL}={BY_BATCH_JOB}"
    folders = {m: fs.names(spark, clean_month_path(lake, m)) for m in months}
    return [m for m, found in folders.items() if any(n.startswith(f"{ARRIVAL}=") and n != own for n in found)]


def clean_month_path(lake: Lakehouse, month: str) -> str:
    return fs.join(lake.clean_path, f"pickup_year_month={month}")


def read_clean(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The clean trip table with its declared schema and column order; an empty table still loads."""
    if not fs.is_complete(spark, lake.clean_path):
        raise TableNotBuiltError(f"clean trip table not built at {lake.clean_path}; run the silver refresh first")
    stopped = [n.removeprefix(REPLACING) for n in fs.names(spark, lake.clean_path) if n.startswith(REPLACING)]
    if stopped:
        raise HalfReplacedError(f"replacing {', '.join(stopped)} in {lake.clean_path} did not finish; replace these months again")
    return spark.read.schema(config.CLEAN_SCHEMA).format(lake.format).load(lake.clean_path).select(*config.CLEAN_COLUMNS)


def read_gold(spark: SparkSession, lake: Lakehouse, table: str) -> DataFrame:
    """An aggregate table by name, with a clear error when it has not been built."""
    path = lake.gold_path(table)
    if not fs.is_complete(spark, path):
        raise TableNotBuiltError(f"aggregate table {table!r} not built at {path}; run the gold refresh first")
    return spark.read.format(lake.format).load(path)


def read_quarantine(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    if not fs.is_complete(spark, lake.quarantine_path):
        raise TableNotBuiltError(f"quarantine table not built at {lake.quarantine_path}")
    stored = spark.read.schema(QUARANTINE_SCHEMA).format(lake.format).load(lake.quarantine_path)
    return stored.select(*QUARANTINE_SCHEMA.fieldNames())
