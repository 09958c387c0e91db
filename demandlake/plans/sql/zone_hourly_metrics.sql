SELECT pickup_zone_id, pickup_date, pickup_hour, pickup_year_month, is_post_congestion_pricing, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, avg(fare_amount / trip_distance) AS avg_fare_per_mile,
       avg(trip_distance) AS avg_trip_distance, avg(trip_duration_minutes) AS avg_duration_minutes
FROM ({{clean_trips}}) GROUP BY ALL
