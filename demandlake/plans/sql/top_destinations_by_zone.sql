WITH c AS (SELECT pickup_zone_id, is_post_congestion_pricing, dropoff_zone_id, count(*) AS trip_count FROM ({{clean_trips}}) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_zone_id, is_post_congestion_pricing ORDER BY trip_count DESC, dropoff_zone_id) AS INTEGER) AS destination_rank,
             sum(trip_count) OVER (PARTITION BY pickup_zone_id, is_post_congestion_pricing) AS total FROM c)
SELECT pickup_zone_id, is_post_congestion_pricing, destination_rank, dropoff_zone_id, trip_count, trip_count / total AS share
FROM r WHERE destination_rank <= 3
