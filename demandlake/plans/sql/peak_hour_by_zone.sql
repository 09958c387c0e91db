WITH c AS (SELECT pickup_zone_id, is_post_congestion_pricing, pickup_hour, count(*) AS n FROM ({{clean_trips}}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_zone_id, is_post_congestion_pricing ORDER BY n DESC, pickup_hour) AS k,
             sum(n) OVER (PARTITION BY pickup_zone_id, is_post_congestion_pricing) AS total FROM c)
SELECT pickup_zone_id, is_post_congestion_pricing, pickup_hour AS peak_hour, n AS peak_trips, CAST(total AS BIGINT) AS total_trips
FROM r WHERE k = 1
