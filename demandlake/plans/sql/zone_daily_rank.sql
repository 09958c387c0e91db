SELECT pickup_date, pickup_zone_id, daily_trip_count,
       CAST(rank() OVER (PARTITION BY pickup_date ORDER BY daily_trip_count DESC) AS INTEGER) AS daily_rank,
       count(*) OVER (PARTITION BY pickup_date) AS zones_that_day
FROM ({{daily_zone_counts}})
