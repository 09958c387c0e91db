WITH c AS (SELECT is_post_congestion_pricing, payment_type, count(*) AS trip_count FROM ({{clean_trips}}) GROUP BY ALL)
SELECT is_post_congestion_pricing, payment_type, trip_count,
       round(100.0 * trip_count / sum(trip_count) OVER (PARTITION BY is_post_congestion_pricing), 1) + 0.0 AS pct_of_period
FROM c
