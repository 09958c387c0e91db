WITH daily AS (SELECT pickup_zone_id, pickup_date, is_post_congestion_pricing AS post, coalesce(sum(total_amount), 0.0) AS r
               FROM ({{clean_trips}}) GROUP BY ALL),
s AS (SELECT pickup_zone_id, coalesce(avg(r) FILTER (WHERE NOT post), 0.0) AS b, coalesce(avg(r) FILTER (WHERE post), 0.0) AS a
      FROM daily GROUP BY ALL)
SELECT pickup_zone_id, b AS avg_daily_revenue_before, a AS avg_daily_revenue_after,
       CASE WHEN b > 0 THEN round(100 * (a - b) / b, 1) + 0.0 END AS pct_change FROM s
