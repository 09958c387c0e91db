"""DuckDB SQL stating exactly what the queries return, used to check the Spark plans.

Each query's SQL is its own file in ``sql/`` beside this module, over views named after the delivered
tables (``taxi_trips``, ``taxi_trips_legacy``, ``taxi_zones``, ``refresh_requests``). A ``{{name}}``
token includes the file ``name.sql`` as a subquery, so shared steps (raw trips, the rules, clean trips)
are written once. Queries over approximate or random results have no SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from demandlake import config

SQL_DIR = Path(__file__).with_name("sql")

# Queries whose result is a batch query's result over every month that arrived in the stream.
STREAM_EQUIVALENTS = {
    "stream_clean_trips": "clean_trips",
    "stream_zone_hourly_metrics": "zone_hourly_metrics",
    "stream_monthly_fee_summary": "monthly_fee_summary",
    "stream_rejection_audit": "rule_rejection_counts",
    "stream_dedup_trips": "distinct_raw_trips",
    "stream_late_rows": "late_rows",
    "stream_demand_shift": "demand_shift_by_zone",
}

# Queries that read every month the tables hold, whatever their own month lists say.
ALL_MONTH_QUERIES = {"refresh_by_request"}

# Files that are building blocks rather than query results.
FRAGMENTS = {"raw_trips", "rules", "zones", "filtered_shift", "late_rows", "distinct_raw_trips"}


def month_filter(months: Sequence[str] | None) -> str:
    if months is None:
        return "TRUE"
    listed = ", ".join(f"'{m}'" for m in sorted(set(months)))
    return f"source_month IN ({listed})"


def render(name: str, months: Sequence[str] | None = config.DEFAULT_MONTHS, sql_dir: Path = SQL_DIR) -> str:
    """The SQL of ``name`` with every ``{{fragment}}`` expanded; ``months=None`` reads every month."""
    text = (sql_dir / f"{name}.sql").read_text()
    text = text.replace("{{month_filter}}", month_filter(months))
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        inner = text[start + 2 : end]
        sub = render(inner, months, SQL_DIR if (SQL_DIR / f"{inner}.sql").exists() else sql_dir)
        text = text[:start] + "\n" + sub + "\n" + text[end + 2 :]
    return text


def all_sql() -> dict[str, str]:
    """Every query name with SQL, mapped to its expanded text."""
    out = {
        p.stem: render(p.stem, months=None if p.stem in ALL_MONTH_QUERIES else config.DEFAULT_MONTHS)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if p.stem not in FRAGMENTS
    }
    for stream, batch in STREAM_EQUIVALENTS.items():
        out[stream] = render(batch, months=None)
    return out
