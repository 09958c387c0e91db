WITH daily AS (
    SELECT z.Borough AS borough, c.pickup_date, c.is_post_congestion_pricing AS post, count(*) AS n
    FROM ({{clean_trips}}) c LEFT JOIN ({{zones}}) z ON z.zone_id = c.pickup_zone_id GROUP BY ALL),
s AS (SELECT borough, coalesce(avg(n) FILTER (WHERE NOT post), 0.0) AS b, coalesce(avg(n) FILTER (WHERE post), 0.0) AS a
      FROM daily GROUP BY borough)
SELECT borough, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
       CASE WHEN b > 0 THEN round(100 * (a - b) / b, 1) + 0.0 END AS pct_change FROM s
