WITH s AS (SELECT pickup_zone_id, count_if(NOT is_post_congestion_pricing) / 96.0 AS b, count_if(is_post_congestion_pricing) / 86.0 AS a
           FROM ({{clean_trips}}) GROUP BY pickup_zone_id)
SELECT pickup_zone_id, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
       CASE WHEN b > 0 THEN round(100 * (a - b) / b, 1) + 0.0 END AS pct_change FROM s
