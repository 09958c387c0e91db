WITH trips AS ({{clean_trips}}),
tolled AS (SELECT pickup_zone_id AS zone FROM trips
           WHERE is_post_congestion_pricing AND pickup_zone_id = dropoff_zone_id AND cbd_congestion_fee IS NOT NULL
           GROUP BY ALL HAVING avg(CAST(cbd_congestion_fee > 0 AS INTEGER)) > 0.5),
daily AS (SELECT CASE WHEN pickup_zone_id IN (FROM tolled) THEN CASE WHEN dropoff_zone_id IN (FROM tolled) THEN 'within' ELSE 'out_of' END
                      WHEN dropoff_zone_id IN (FROM tolled) THEN 'into' ELSE 'outside' END AS flow,
                 pickup_date, is_post_congestion_pricing AS post, count(*) AS n FROM trips GROUP BY ALL),
s AS (SELECT flow, coalesce(avg(n) FILTER (WHERE NOT post), 0.0) AS b, coalesce(avg(n) FILTER (WHERE post), 0.0) AS a FROM daily GROUP BY ALL)
SELECT flow, b AS avg_daily_trips_before, a AS avg_daily_trips_after, CASE WHEN b > 0 THEN round(100 * (a - b) / b, 1) + 0.0 END AS pct_change,
       round(100 * ((a / nullif(b, 0)) / nullif((SELECT a / nullif(b, 0) FROM s WHERE flow = 'outside'), 0) - 1), 1) + 0.0 AS net_pct_change
FROM s
