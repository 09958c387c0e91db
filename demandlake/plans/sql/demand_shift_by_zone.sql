WITH daily AS (
    SELECT pickup_zone_id, pickup_date, is_post_congestion_pricing AS post, count(*) AS n
    FROM ({{clean_trips}}) GROUP BY ALL),
shift AS (
    SELECT pickup_zone_id,
           coalesce(avg(n) FILTER (WHERE NOT post), 0.0) AS b,
           coalesce(avg(n) FILTER (WHERE post), 0.0) AS a
    FROM daily GROUP BY pickup_zone_id)
SELECT s.pickup_zone_id, z.Borough AS borough, z.Zone AS zone_name, s.b AS avg_daily_trips_before,
       s.a AS avg_daily_trips_after, CASE WHEN s.b > 0 THEN round(100 * (s.a - s.b) / s.b, 1) + 0.0 END AS pct_change
FROM shift s LEFT JOIN ({{zones}}) z ON z.zone_id = s.pickup_zone_id
