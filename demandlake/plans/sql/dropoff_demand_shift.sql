WITH daily AS (SELECT dropoff_zone_id, pickup_date, is_post_congestion_pricing AS post, count(*) AS n
               FROM ({{clean_trips}}) GROUP BY ALL),
s AS (SELECT dropoff_zone_id, coalesce(avg(n) FILTER (WHERE NOT post), 0.0) AS b, coalesce(avg(n) FILTER (WHERE post), 0.0) AS a
      FROM daily GROUP BY ALL)
SELECT dropoff_zone_id, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
       CASE WHEN b > 0 THEN round(100 * (a - b) / b, 1) + 0.0 END AS pct_change FROM s
