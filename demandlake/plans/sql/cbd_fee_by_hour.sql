SELECT pickup_hour, count(*) AS total_trips,
       CAST(count_if(coalesce(cbd_congestion_fee > 0, false)) AS BIGINT) AS trips_charged_cbd_fee,
       sum(cbd_congestion_fee) AS total_cbd_fee_revenue,
       round(100.0 * count_if(coalesce(cbd_congestion_fee > 0, false)) / count(*), 1) + 0.0 AS pct_trips_charged_cbd_fee
FROM ({{clean_trips}}) WHERE is_post_congestion_pricing GROUP BY pickup_hour
