WITH r AS (SELECT pickup_zone_id, is_post_congestion_pricing, trip_duration_minutes AS v,
                  row_number() OVER (PARTITION BY pickup_zone_id, is_post_congestion_pricing ORDER BY trip_duration_minutes) AS pos,
                  count(*) OVER (PARTITION BY pickup_zone_id, is_post_congestion_pricing) AS n
           FROM ({{clean_trips}}))
SELECT pickup_zone_id, is_post_congestion_pricing, max(n) AS trip_count,
       max(v) FILTER (WHERE pos = ceil(0.5 * n)) AS median_minutes, max(v) FILTER (WHERE pos = ceil(0.9 * n)) AS p90_minutes
FROM r GROUP BY ALL
