WITH c AS (SELECT * FROM ({{clean_trips}})),
days AS (SELECT is_post_congestion_pricing AS post, count(DISTINCT pickup_date) AS d FROM c GROUP BY ALL),
h AS (SELECT pickup_hour, is_post_congestion_pricing AS post, count(*) AS n FROM c GROUP BY ALL),
s AS (SELECT h.pickup_hour, coalesce(sum(h.n / days.d) FILTER (WHERE NOT h.post), 0.0) AS b,
             coalesce(sum(h.n / days.d) FILTER (WHERE h.post), 0.0) AS a
      FROM h JOIN days ON h.post = days.post GROUP BY h.pickup_hour)
SELECT pickup_hour, b AS avg_daily_trips_before, a AS avg_daily_trips_after,
       CASE WHEN b > 0 THEN round(100 * (a - b) / b, 1) + 0.0 END AS pct_change FROM s
