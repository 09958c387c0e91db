WITH d AS (SELECT pickup_date, is_post_congestion_pricing AS post, count(*) AS n FROM ({{clean_trips}}) GROUP BY ALL),
w AS (SELECT CAST(isodow(pickup_date) AS INTEGER) AS day_of_week, post, sum(n) / count(*) AS m FROM d GROUP BY ALL),
s AS (SELECT day_of_week, coalesce(sum(m) FILTER (WHERE NOT post), 0.0) AS b, coalesce(sum(m) FILTER (WHERE post), 0.0) AS a
      FROM w GROUP BY day_of_week)
SELECT day_of_week, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
       CASE WHEN b > 0 THEN round(100 * (a - b) / b, 1) + 0.0 END AS pct_change FROM s
