SELECT pickup_zone_id, CAST(count_if(NOT is_post_congestion_pricing) AS BIGINT) AS trips_before,
       CAST(count_if(is_post_congestion_pricing) AS BIGINT) AS trips_after,
       avg(fare_amount / trip_distance) FILTER (WHERE NOT is_post_congestion_pricing) AS fare_per_mile_before,
       avg(fare_amount / trip_distance) FILTER (WHERE is_post_congestion_pricing) AS fare_per_mile_after,
       avg(fare_amount / trip_distance) FILTER (WHERE is_post_congestion_pricing)
         - avg(fare_amount / trip_distance) FILTER (WHERE NOT is_post_congestion_pricing) AS difference
FROM ({{clean_trips}}) GROUP BY pickup_zone_id
