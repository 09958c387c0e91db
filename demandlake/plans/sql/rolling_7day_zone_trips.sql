SELECT pickup_zone_id, pickup_date,
       CAST(sum(daily_trip_count) OVER w AS BIGINT) AS trips_7d, CAST(count(*) OVER w AS INTEGER) AS days_with_trips_7d
FROM ({{daily_zone_counts}})
WINDOW w AS (PARTITION BY pickup_zone_id ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
