WITH m AS (SELECT pickup_zone_id, pickup_year_month, count(*) AS trip_count,
                  CAST(substr(pickup_year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(pickup_year_month, 6, 2) AS INTEGER) AS idx
           FROM ({{clean_trips}}) GROUP BY ALL),
p AS (SELECT cur.pickup_zone_id, cur.pickup_year_month, cur.trip_count,
             CASE WHEN cur.idx - 1 >= 2024 * 12 + 10 THEN coalesce(prev.trip_count, 0) END AS prev_month_trips
      FROM m cur LEFT JOIN m prev ON prev.pickup_zone_id = cur.pickup_zone_id AND prev.idx = cur.idx - 1)
SELECT pickup_zone_id, pickup_year_month, trip_count, CAST(prev_month_trips AS BIGINT) AS prev_month_trips,
       CASE WHEN prev_month_trips > 0 THEN round(100.0 * (trip_count - prev_month_trips) / prev_month_trips, 1) + 0.0 END AS pct_change
FROM p
