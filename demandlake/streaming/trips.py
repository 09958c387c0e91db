"""Structured Streaming versions of the cleaning and aggregate jobs.

Arriving monthly files are read as file streams with their declared layouts and conformed to the common
raw schema. Exactly-once results come from Spark itself:

* clean trips and rejects join the tables that the batch jobs write, each micro-batch in partitions of its
  own, which it replaces if it runs again;
* other row outputs (late rows, de-duplicated rows) use the Parquet file sink, whose commit log makes a
  restarted query neither lose nor repeat a file's rows;
* aggregates keep their running state in the checkpointed state store and rewrite their table from the
  complete result after each micro-batch, so replaying a batch after a stop rewrites the same table.

No watermark is set where every row must count whatever its delay; the windowed counts are the one view
that closes windows after a lateness allowance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from demandlake import config
from demandlake.functions.calendar import month_index, month_key, month_key_index
from demandlake.operators import compare, quality
from demandlake.operators.conform import conform, union_all
from demandlake.operators.joins import attach_lookup
from demandlake.plans import gold
from demandlake.plans.silver import clean, trip_rules
from demandlake.sources import fs
from demandlake.sources.lake import ARRIVAL, Lakehouse, folders_side_by_side, setting, write_months
from demandlake.sources.trips import MONTH_IN_NAME
from demandlake.sources.zones import read_zone_lookup


@dataclass(frozen=True)
class ArrivingFiles:
    """A folder where monthly files arrive, one glob per layout (for example ``yellow_*_2025-*.parquet``).

    A name without wildcards may also be that of a table folder, in which the files arrive."""

    folder: str
    layouts: tuple[tuple[str, str], ...]  # (glob of the file names, layout table name in config.LAYOUTS)
    max_files_per_trigger: int | None = None

    @classmethod
    def delivered_tables(cls, folder: str, max_files_per_trigger: int | None = None) -> ArrivingFiles:
        globs = tuple((f"{name}.parquet", name) for name in config.TRIP_TABLES)
        return cls(folder, globs, max_files_per_trigger)


def raw_stream(spark: SparkSession, files: ArrivingFiles) -> DataFrame:
    """All arriving rows of every layout, conformed to the common raw schema. Rows without a month get that of
    their file's name."""
    named = F.nullif(F.regexp_extract("_metadata.file_name", MONTH_IN_NAME, 1), F.lit(""))
    streams = []
    for glob, layout in files.layouts:
        reader, path = spark.readStream.schema(config.LAYOUTS[layout]), fs.join(files.folder, glob)
        if not fs.is_folder(spark, path):  # the filter looks at the names of files only, not of folders
            reader, path = reader.option("pathGlobFilter", glob), files.folder
        if files.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files.max_files_per_trigger)
        arrived = reader.parquet(path).withColumn("source_month", F.coalesce("source_month", named))
        streams.append(conform(arrived, config.RAW_SCHEMA, config.RENAMES))
    return union_all(streams)


def _checkpoint(lake: Lakehouse, name: str) -> str:
    return fs.join(lake.root, "_checkpoints", name)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything that has arrived, then stop; a later call resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _append_files(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", path)


def _add_to_months(df: DataFrame, path: str, month: str, checkpoint: str, fmt: str) -> DataStreamWriter:
    """Add arriving rows to a monthly table that batch jobs may write too.

    A micro-batch that was written before a stop is not written again, so it can't bring back rows that a batch
    job has replaced since.
    """
    spark = df.sparkSession
    if not fs.is_complete(spark, path):
        write_months(spark.createDataFrame([], df.schema), path, month, fmt)

    def write(batch: DataFrame, batch_id: int) -> None:
        written = fs.join(f"{checkpoint}-written", str(batch_id))
        if fs.exists(spark, written):
            return
        rows = batch.withColumn(ARRIVAL, F.lit(f"stream-{batch_id}"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with folders_side_by_side(batch.sparkSession):
            writer.partitionBy(month, ARRIVAL).format(fmt).save(path)
        fs.touch(spark, written)

    return df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def _rewrite_table(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink: replace the table at ``path`` with the complete result of the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    return write


def _complete_aggregate(df: DataFrame, path: str, checkpoint: str, finish=None) -> DataStreamWriter:
    return (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_table(path, finish))
    )


# --- row outputs -----------------------------------------------------------------------------------------


def stream_clean_trips(spark: SparkSession, files: ArrivingFiles, lake: Lakehouse) -> None:
    """Append clean trips (partitioned by month) and quarantine rejects (by file month) as files arrive."""
    raw = raw_stream(spark, files)
    run_until_caught_up(
        _add_to_months(clean(raw), lake.clean_path, "pickup_year_month", _checkpoint(lake, "clean"), lake.format)
    )
    rejects = quality.reject_rows(raw, trip_rules())
    run_until_caught_up(
        _add_to_months(rejects, lake.quarantine_path, "source_month", _checkpoint(lake, "quarantine"), lake.format)
    )


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started in the body keep their state on the executors' disks instead of in memory. One that goes on from
    a checkpoint stays with the store it began with."""
    with setting(spark, _STATE_STORE, _ON_DISK):
        yield


def stream_dedup_trips(spark: SparkSession, files: ArrivingFiles, path: str, checkpoint: str) -> None:
    """Pass each distinct raw record once; a copy is dropped however late it arrives.

    The seen-row state lives in the checkpointed state store, hash-partitioned by the whole row. It grows with every
    distinct record, so it is kept on disk.
    """
    deduped = raw_stream(spark, files).dropDuplicates()
    with state_on_disk(spark):
        run_until_caught_up(_append_files(deduped, path, checkpoint))


def stream_late_rows(spark: SparkSession, files: ArrivingFiles, path: str, checkpoint: str) -> None:
    """Route rows whose pickup month differs from their file month to a side table."""
    raw = raw_stream(spark, files)
    late = raw.where(month_key("pickup_datetime") != F.col("source_month")).select(
        "pickup_zone_id",
        "pickup_datetime",
        "source_month",
        (month_index("pickup_datetime") - month_key_index("source_month")).cast("int").alias("months_off"),
    )
    run_until_caught_up(_append_files(late, path, checkpoint))


# --- continuously maintained aggregates -----------------------------------------------------------------


def _keep_changes(path: str):
    """foreachBatch sink for update mode: write the groups that a batch changed to a folder of its own.

    Nothing stored earlier is touched, and a batch that runs again after a stop replaces its own folder,
    so no stop can lose rows. :func:`newest_values` reads the current table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(fs.join(path, f"batch={batch_id}"))

    return write


def newest_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current row of every group that :func:`_keep_changes` wrote: the one of its latest batch."""
    stored = spark.read.parquet(path)
    values = [c for c in stored.columns if c not in keys and c != "batch"]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def stream_zone_hourly_metrics(spark: SparkSession, files: ArrivingFiles, path: str, checkpoint: str) -> None:
    """Keep the zone-hour metrics table current; no row is dropped for lateness.

    The running aggregates live in the state store; each micro-batch emits and writes only the groups it
    changed (update mode). Read the table with :func:`newest_values`.
    """
    fs.shared_root(spark)
    metrics = gold.build_zone_hourly_metrics(clean(raw_stream(spark, files)))
    writer = (
        metrics.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_changes(path))
    )
    run_until_caught_up(writer)


def stream_monthly_fee_summary(spark: SparkSession, files: ArrivingFiles, path: str, checkpoint: str) -> None:
    """Keep the monthly fee summary current as files arrive."""
    summary = gold.build_monthly_fee_summary(clean(raw_stream(spark, files)))
    run_until_caught_up(_complete_aggregate(summary, path, checkpoint))


def stream_rejection_audit(spark: SparkSession, files: ArrivingFiles, path: str, checkpoint: str) -> None:
    """Running raw, clean and per-rule rejected counts per file month."""
    counts = quality.rule_counts(raw_stream(spark, files), trip_rules(), by=["source_month"])
    run_until_caught_up(_complete_aggregate(counts, path, checkpoint))


def stream_demand_shift(
    spark: SparkSession, files: ArrivingFiles, zones_path: str, path: str, checkpoint: str
) -> None:
    """Keep the per-zone before/after comparison current.

    The stream maintains zone-day trip counts as state; after each batch the comparison and the lookup
    join are computed from those counts (at most one row per zone and day) and the table rewritten.
    """
    daily = compare.daily_totals(clean(raw_stream(spark, files)), ["pickup_zone_id"])

    def finish(counts: DataFrame) -> DataFrame:
        shift = compare.period_shift(counts, ["pickup_zone_id"])
        zones = read_zone_lookup(spark, zones_path)
        named = attach_lookup(shift, zones, "pickup_zone_id", "LocationID", {"Borough": "borough", "Zone": "zone_name"})
        return named.select(
            "pickup_zone_id", "borough", "zone_name", "avg_daily_trips_before", "avg_daily_trips_after", "pct_change"
        )

    run_until_caught_up(_complete_aggregate(daily, path, checkpoint, finish))


def stream_windowed_zone_counts(
    spark: SparkSession,
    files: ArrivingFiles,
    path: str,
    checkpoint: str,
    window: str = "1 hour",
    lateness: str = "1 day",
) -> None:
    """Pickups per zone in event-time windows on the pickup clock.

    A window is closed and written once the watermark (the latest pickup seen minus ``lateness``) passes
    its end; rows arriving for a closed window are dropped. State holds only the open windows.
    """
    # Watermarks need an instant; the wall clock is read as UTC so that windows follow wall-clock hours
    # whatever the session time zone, and window bounds are turned back into wall-clock values.
    event_time = F.timestamp_seconds(F.unix_timestamp("pickup_datetime"))
    trips = clean(raw_stream(spark, files)).withColumn("_event_time", event_time).withWatermark("_event_time", lateness)
    counts = trips.groupBy(F.window("_event_time", window), "pickup_zone_id").agg(F.count(F.lit(1)).alias("trip_count"))
    epoch = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")

    def wall_clock(c: str) -> F.Column:
        return F.timestamp_add("SECOND", F.unix_seconds(F.col(c)), epoch)

    out = counts.select(
        wall_clock("window.start").alias("window_start"),
        wall_clock("window.end").alias("window_end"),
        "pickup_zone_id",
        "trip_count",
    )
    run_until_caught_up(_append_files(out, path, checkpoint))
