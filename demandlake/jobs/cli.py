"""Command line for the refresh jobs, usable with ``spark-submit`` or ``python -m demandlake.jobs.cli``.

    spark-submit demandlake/jobs/cli.py full-refresh --data-dir s3a://raw/taxi --lake s3a://lake/taxi 2025-01 2025-02

Months are positional ``yyyy-MM`` values; none means the default six months. ``stream-clean`` processes
every file that has arrived in ``--data-dir`` since the last run (its checkpoint lives under ``--lake``).
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from demandlake.jobs import refresh
from demandlake.sources.lake import Lakehouse, read_clean
from demandlake.streaming import trips as streams
from demandlake.streaming.trips import ArrivingFiles
from demandlake.sources.landing import land_months


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="demandlake")
    parser.add_argument("stage", choices=["land", "silver", "gold", "full-refresh", "replace-months", "new-months", "stream-clean"])
    parser.add_argument("--data-dir", required=True, help="folder of the delivered trip tables and zone lookup")
    parser.add_argument("--lake", required=True, help="root folder of the lakehouse tables")
    parser.add_argument("--month-files", action="store_true", help="--data-dir holds files named for their month, and the lookup as taxi_zone_lookup.csv")
    parser.add_argument("--format", default="parquet", help="file format of the lakehouse tables, such as parquet or orc")
    parser.add_argument("months", nargs="*", help="yyyy-MM months; none means the default six")
    args = parser.parse_intermixed_args(argv)
    logging.basicConfig(level=logging.INFO)

    spark = (
        SparkSession.builder.appName(f"demandlake-{args.stage}")
        # Runtime re-planning: coalesce small shuffle partitions, split skewed ones.
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    inputs = (refresh.RawInputs.month_files if args.month_files else refresh.RawInputs.in_folder)(args.data_dir)
    lake = Lakehouse(args.lake, args.format)
    months = args.months or None
    if args.stage == "land":
        result = [r.__dict__ for r in land_months(spark, inputs.trips, inputs.zones_path, lake, months)]
    elif args.stage == "silver":
        result = refresh.silver_refresh(spark, lake.landing, lake, months)
    elif args.stage == "gold":
        result = refresh.gold_refresh(spark, lake)
    elif args.stage == "stream-clean":
        streams.stream_clean_trips(spark, ArrivingFiles.delivered_tables(args.data_dir), lake)
        result = {"clean_rows": read_clean(spark, lake).count()}
    elif args.stage == "new-months":
        result = [r.__dict__ for r in refresh.refresh_new_months(spark, inputs, lake)]
    elif args.stage == "replace-months":
        result = refresh.replace_month_partitions(spark, lake.landing, lake, months or [])
    else:
        result = refresh.full_refresh(spark, inputs, lake, months)
    print(json.dumps(result))
    return 0


if __name__ == "__main__":
    sys.exit(main())
