SELECT pickup_zone_id, pickup_date, is_post_congestion_pricing, count(*) AS daily_trip_count
FROM ({{clean_trips}}) GROUP BY ALL
