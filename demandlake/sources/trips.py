"""Monthly trip files: where they live, how one month or a list of months is read into the raw schema.

Three kinds of source are supported:

* :class:`TripTables` -- delivered tables (one per file layout) whose rows carry the ``source_month`` of
  the monthly file they came from. A month is read with a pushed-down ``source_month`` predicate, so a
  table partitioned by month on disk is pruned to the requested folders.
* :class:`MonthFiles` -- a folder of published files, where only a file's name tells its month.
* :class:`LandingArea` -- the landing zone written by :func:`demandlake.sources.landing.land_months`, one
  folder per month, each complete only once Spark committed its ``_SUCCESS`` marker.

Either way every month is conformed to :data:`demandlake.config.RAW_SCHEMA` before the union, so layouts
that differ in column order, presence, case or numeric type combine by name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import config
from demandlake.operators.conform import conform, union_all
from demandlake.sources import fs


class MissingMonthError(ValueError):
    """A requested month has no monthly file in the source."""


def resolve_months(months: Sequence[str] | None) -> list[str]:
    """NULL or an empty list means the default six months; otherwise the list as given, repeats kept."""
    if months is None or len(months) == 0:
        return list(config.DEFAULT_MONTHS)
    return [str(m) for m in months]


def with_multiplicity(df: DataFrame, counts: Counter, month_column: str = "source_month") -> DataFrame:
    """Repeat each row as many times as its month was requested (only when a month repeats)."""
    if all(n == 1 for n in counts.values()):
        return df
    pairs = []
    for month, n in sorted(counts.items()):
        pairs += [F.lit(month), F.lit(n)]
    copies = F.coalesce(F.element_at(F.create_map(*pairs), F.col(month_column)), F.lit(1))
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("_copy")


# Folder key of a landed month: ``<trips root>/landed_month=<yyyy-MM>/``.
MONTH_FOLDER_KEY = "landed_month"

# Months held by a set of source files, keyed by the state of the files.
_MONTHS_SEEN: dict[tuple, frozenset[str]] = fs.BoundedMemo()


@dataclass(frozen=True)
class TripTables:
    """Delivered trip tables whose rows carry ``source_month``; one table per file layout."""

    paths: tuple[str, ...]

    @classmethod
    def in_folder(cls, folder: str) -> TripTables:
        return cls(tuple(fs.join(folder, f"{name}.parquet") for name in config.TRIP_TABLES))

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(path)

    def layouts(self, spark: SparkSession, months: Sequence[str]) -> list[TripTables]:
        """One source per file layout."""
        return [TripTables((path,)) for path in self.paths]

    def rows(self, spark: SparkSession, months: Sequence[str]) -> DataFrame:
        """The rows of ``months`` as delivered; for a source of one layout."""
        (path,) = self.paths
        return self._read(spark, path).where(F.col("source_month").isin(list(months)))

    def months_present(self, spark: SparkSession, months: Sequence[str]) -> set[str]:
        return set(months) & self.all_months(spark)

    def all_months(self, spark: SparkSession) -> frozenset[str]:
        """Every ``source_month`` the tables hold: one scan of that single column per version of the files,
        remembered for as long as no file changes."""
        months = union_all(self._read(spark, p).select("source_month") for p in self.paths)
        key = fs.table_state(months, *self.paths)
        if key not in _MONTHS_SEEN:
            found = months.distinct()
            _MONTHS_SEEN[key] = frozenset(r.source_month for r in found.collect())
        return _MONTHS_SEEN[key]

    def read(self, spark: SparkSession, months: Sequence[str], check: bool = True) -> DataFrame:
        """All rows of the listed months in the raw schema; a month listed n times appears n times."""
        counts = Counter(months)
        if check:
            _require(set(counts), self.months_present(spark, list(counts)))
        wanted = sorted(counts)
        frames = [
            conform(self._read(spark, p).where(F.col("source_month").isin(wanted)), config.RAW_SCHEMA, config.RENAMES)
            for p in self.paths
        ]
        return with_multiplicity(union_all(frames), counts)


#: The month at the end of a monthly file's name, before its extension.
MONTH_IN_NAME = r"(\d{4}-\d{2})(?:\.[A-Za-z]+)*$"


@dataclass(frozen=True)
class MonthFiles:
    """Published Parquet files of trips, each named for its month (``..._2025-01.parquet``).

    The rows carry no month, so they get that of their file's name. A month may have several files, in any
    layout. ``files`` narrows the source to some of the folder's files.
    """

    folder: str
    files: tuple[str, ...] | None = None

    def _months_of_files(self, spark: SparkSession) -> dict[str, str]:
        listed = fs.names(spark, self.folder) if self.files is None else self.files
        found = {name: re.search(MONTH_IN_NAME, name) for name in listed if name.endswith(".parquet")}
        return {name: match[1] for name, match in found.items() if match}

    def all_months(self, spark: SparkSession) -> frozenset[str]:
        return frozenset(self._months_of_files(spark).values())

    def months_present(self, spark: SparkSession, months: Sequence[str]) -> set[str]:
        return set(months) & self.all_months(spark)

    def layouts(self, spark: SparkSession, months: Sequence[str]) -> list[MonthFiles]:
        """One source per file layout among the files of ``months``; reads the schema of each of these files."""
        by_layout: dict[str, list[str]] = {}
        for name, month in self._months_of_files(spark).items():
            if month in months:
                layout = spark.read.parquet(fs.join(self.folder, name)).schema.json()
                by_layout.setdefault(layout, []).append(name)
        return [MonthFiles(self.folder, tuple(names)) for names in by_layout.values()]

    def rows(self, spark: SparkSession, months: Sequence[str]) -> DataFrame:
        """The rows of ``months`` as published, with their month added; for a source of one layout."""
        by_month: dict[str, list[str]] = {}
        for name, month in self._months_of_files(spark).items():
            if month in months:
                by_month.setdefault(month, []).append(fs.join(self.folder, name))
        return union_all(
            spark.read.parquet(*paths).withColumn("source_month", F.lit(month)) for month, paths in by_month.items()
        )

    def read(self, spark: SparkSession, months: Sequence[str], check: bool = True) -> DataFrame:
        """All rows of the listed months in the raw schema; a month listed n times appears n times."""
        counts = Counter(months)
        if check:
            _require(set(counts), self.months_present(spark, months))
        frames = [conform(part.rows(spark, months), config.RAW_SCHEMA, config.RENAMES) for part in self.layouts(spark, months)]
        return with_multiplicity(union_all(frames), counts)


# Written into a landed month's folder once the job that copied it has committed.
LANDED_MARKER = "_LANDED"


@dataclass(frozen=True)
class LandingArea:
    """Landed monthly copies, one folder per month under ``<root>/trips/``, plus the zone lookup.

    A month's folder is complete when it carries the landing marker (or, for a folder written whole by
    one job, Spark's ``_SUCCESS`` marker).
    """

    root: str
    format: str = "parquet"

    @property
    def trips_root(self) -> str:
        return fs.join(self.root, "trips")

    def month_path(self, month: str, copy: int = 1) -> str:
        return fs.join(self.copies_root(copy), f"{MONTH_FOLDER_KEY}={month}")

    def copies_root(self, copy: int) -> str:
        """Where months land from the first, second, ... source table that holds them: tables differ in
        layout, so their rows of one month are kept apart."""
        return self.trips_root if copy == 1 else f"{self.trips_root}-{copy}"

    def month_paths(self, spark: SparkSession, month: str) -> list[str]:
        """The month's folders, one per source table that held it."""
        found = [self.month_path(month)]
        while fs.exists(spark, self.month_path(month, len(found) + 1)):
            found.append(self.month_path(month, len(found) + 1))
        return found

    @property
    def zones_path(self) -> str:
        return fs.join(self.root, "taxi_zone_lookup")

    def is_landed(self, spark: SparkSession, month: str) -> bool:
        path = self.month_path(month)
        return fs.exists(spark, fs.join(path, LANDED_MARKER)) or fs.is_complete(spark, path)

    def all_months(self, spark: SparkSession) -> frozenset[str]:
        """Every month with a complete landed copy."""
        key = f"{MONTH_FOLDER_KEY}="
        found = [n.removeprefix(key) for n in fs.names(spark, self.trips_root) if n.startswith(key)]
        return frozenset(self.months_present(spark, found))

    def months_present(self, spark: SparkSession, months: Sequence[str]) -> set[str]:
        return {m for m in set(months) if self.is_landed(spark, m)}

    def read_month(self, spark: SparkSession, month: str) -> DataFrame:
        return union_all(self._read_copy(spark, path, month) for path in self.month_paths(spark, month))

    def _read_copy(self, spark: SparkSession, path: str, month: str) -> DataFrame:
        raw = spark.read.format(self.format).load(path)
        if "source_month" not in {c.lower() for c in raw.columns}:
            raw = raw.withColumn("source_month", F.lit(month))
        return conform(raw, config.RAW_SCHEMA, config.RENAMES).withColumn("source_month", F.lit(month))

    def read(self, spark: SparkSession, months: Sequence[str], check: bool = True) -> DataFrame:
        if check:
            _require(set(months), self.months_present(spark, months))
        return union_all(self.read_month(spark, m) for m in months)


def _require(wanted: set[str], present: set[str]) -> None:
    missing = sorted(wanted - present)
    if missing:
        raise MissingMonthError(f"no monthly trip file for {', '.join(missing)}")


#: What can be landed.
PublishedTrips = TripTables | MonthFiles
TripSource = PublishedTrips | LandingArea


def scan_month(spark: SparkSession, source: TripSource, month: str) -> DataFrame:
    """One monthly file in the raw schema, tagged with its month; no row dropped or repaired."""
    return source.read(spark, [month])


def union_months(spark: SparkSession, source: TripSource, months: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL of the listed months (default six), matched by column name; nothing de-duplicated."""
    listed = resolve_months(months)
    return source.read(spark, listed)
