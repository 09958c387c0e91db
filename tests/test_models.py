"""Queries without DuckDB SQL, checked against brute-force versions, exact counts or their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from demandlake.plans import analytics, gold, silver


def _clean_pd(spark, folder) -> pd.DataFrame:
    return silver.clean_trips(spark, folder).toPandas()


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    s = np.sort(values)
    n = len(s)
    lo = np.searchsorted(s, v, side="left") + 1
    hi = np.searchsorted(s, v, side="right")
    return hi >= lo and any(abs(p - q * n) <= 0.01 * n + 1 for p in (lo, hi, min(max(round(q * n), lo), hi)))


def test_approx_fare_quartiles_respect_the_rank_error(spark, mid_dir):
    trips = _clean_pd(spark, mid_dir)
    got = analytics.approx_fare_quantiles_by_zone(spark, mid_dir).collect()
    groups = dict(tuple(trips.groupby(["pickup_zone_id", "is_post_congestion_pricing"])))
    assert len(got) == len(groups)
    for r in got:
        fares = groups[(r.pickup_zone_id, r.is_post_congestion_pricing)].fare_amount.to_numpy()
        assert r.trip_count == len(fares)
        assert r.fare_q25 <= r.fare_median <= r.fare_q75
        for v, q in ((r.fare_q25, 0.25), (r.fare_median, 0.5), (r.fare_q75, 0.75)):
            assert _rank_ok(fares, v, q)


def test_approx_distinct_pairs_within_five_percent(spark, mid_dir):
    trips = _clean_pd(spark, mid_dir)
    exact = trips.groupby("pickup_year_month")[["pickup_zone_id", "dropoff_zone_id"]].apply(
        lambda g: len(set(zip(g.pickup_zone_id, g.dropoff_zone_id)))
    )
    for r in analytics.approx_distinct_od_pairs(spark, mid_dir).collect():
        assert abs(r.distinct_pairs - exact[r.pickup_year_month]) <= 0.05 * exact[r.pickup_year_month]


def test_heavy_hitters_report_every_heavy_pair_and_no_light_one(spark, mid_dir):
    trips = _clean_pd(spark, mid_dir)
    got = {(r.is_post_congestion_pricing, r.pickup_zone_id, r.dropoff_zone_id): r.est_trips for r in analytics.heavy_hitter_od_pairs(spark, mid_dir).collect()}
    for flag, g in trips.groupby("is_post_congestion_pricing"):
        n = len(g)
        counts = g.groupby(["pickup_zone_id", "dropoff_zone_id"]).size()
        for (a, b), c in counts.items():
            key = (flag, a, b)
            if c >= 0.01 * n:
                assert key in got
            if c < 0.005 * n:
                assert key not in got
            if key in got:
                assert abs(got[key] - c) <= 0.005 * n


def test_sample_size_is_within_four_sigma_per_month(spark, mid_dir):
    trips = silver.clean_trips(spark, mid_dir)
    sample = analytics.sample_trips(spark, mid_dir, fraction=0.05, seed=3)
    total = {r.pickup_year_month: r["count"] for r in trips.groupBy("pickup_year_month").count().collect()}
    kept = {r.pickup_year_month: r["count"] for r in sample.groupBy("pickup_year_month").count().collect()}
    for month, n in total.items():
        assert abs(kept.get(month, 0) - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert sample.subtract(trips).count() == 0


def test_exact_percentiles_take_input_values_at_ceil_positions(spark, small_dir):
    from demandlake.operators.percentiles import exact_percentiles

    df = spark.createDataFrame([(1, float(v)) for v in [5, 1, 3, 3, 9, 7, 2]] + [(2, 4.0)], "g int, v double")
    rows = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"med": 0.5, "p90": 0.9}).collect()}
    assert (rows[1].n, rows[1].med, rows[1].p90) == (7, 3.0, 9.0)
    assert (rows[2].n, rows[2].med, rows[2].p90) == (1, 4.0, 4.0)


def test_exact_percentiles_refine_large_groups_exactly(spark):
    import random

    from demandlake.operators.percentiles import exact_percentiles

    rnd = random.Random(5)
    rows = [(1, rnd.choice([0.5, 2.0, 2.0, 7.25]) if i % 3 else rnd.random() * 100) for i in range(400)]
    rows += [(2, float(i % 4)) for i in range(50)] + [(3, float("nan")), (3, 1.0), (3, float("nan"))]
    df = spark.createDataFrame(rows, "g int, v double")
    qs = {"q10": 0.1, "med": 0.5, "p90": 0.9}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", qs, final_rows=3, bins=4).collect()}
    for g in (1, 2, 3):
        values = sorted((v for gg, v in rows if gg == g), key=lambda x: (math.isnan(x), x))
        n = len(values)
        assert got[g].n == n
        for name, q in qs.items():
            expected = values[max(math.ceil(q * n), 1) - 1]
            value = getattr(got[g], name)
            assert (math.isnan(expected) and math.isnan(value)) or value == expected, (g, name, value, expected)


def test_exact_percentiles_refine_over_many_rounds(spark):
    from demandlake.operators.percentiles import exact_percentiles

    df = spark.createDataFrame([(1, float(2**i)) for i in range(40)], "g int, v double")  # each round drops one value
    assert exact_percentiles(df, ["g"], "v", {"low": 0.1}, final_rows=3, bins=2, max_rounds=9).collect() == [(1, 40, 8.0)]


def test_shift_significance_matches_a_direct_welch_computation(spark, small_dir):
    from demandlake.plans import gold

    daily = gold.daily_zone_counts(spark, small_dir).toPandas()
    got = {r.pickup_zone_id: r for r in analytics.zone_shift_significance(spark, small_dir).collect()}
    for zone, g in daily.groupby("pickup_zone_id"):
        b = g[~g.is_post_congestion_pricing].daily_trip_count.to_numpy(dtype=float)
        a = g[g.is_post_congestion_pricing].daily_trip_count.to_numpy(dtype=float)
        r = got[zone]
        assert (r.days_before, r.days_after) == (len(b), len(a))
        if len(b) < 2 or len(a) < 2 or (b.var(ddof=1) / len(b) + a.var(ddof=1) / len(a)) == 0:
            assert r.t_stat is None
            continue
        sb, sa = b.var(ddof=1) / len(b), a.var(ddof=1) / len(a)
        t = (a.mean() - b.mean()) / math.sqrt(sb + sa)
        dof = (sb + sa) ** 2 / (sb**2 / (len(b) - 1) + sa**2 / (len(a) - 1))
        assert math.isclose(r.t_stat, t, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.welch_df, dof, rel_tol=1e-9)
        assert r.significant_95 == (abs(t) > 1.96)
