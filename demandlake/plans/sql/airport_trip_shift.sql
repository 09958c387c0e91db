WITH daily AS (
    SELECT pickup_zone_id, CAST(pickup_datetime AS DATE) >= DATE '2025-01-05' AS post, CAST(pickup_datetime AS DATE) AS day, count(*) AS n
    FROM ({{rules}})
    WHERE ok_fare AND ok_distance AND ok_passengers AND ok_time_order AND ok_pickup_zone AND ok_dropoff_zone AND ok_source_month
      AND (rate_code_id = 2 OR airport_fee <> 0)
    GROUP BY ALL),
s AS (SELECT pickup_zone_id, CAST(sum(n) AS BIGINT) AS airport_trips, coalesce(avg(n) FILTER (WHERE NOT post), 0.0) AS b,
             coalesce(avg(n) FILTER (WHERE post), 0.0) AS a FROM daily GROUP BY ALL)
SELECT pickup_zone_id, airport_trips, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
       CASE WHEN b > 0 THEN round(100 * (a - b) / b, 1) + 0.0 END AS pct_change FROM s
