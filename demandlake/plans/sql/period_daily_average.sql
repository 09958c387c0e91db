SELECT pickup_zone_id, is_post_congestion_pricing, avg(daily_trip_count) AS avg_daily_trips, count(*) AS active_days
FROM ({{daily_zone_counts}}) GROUP BY ALL
