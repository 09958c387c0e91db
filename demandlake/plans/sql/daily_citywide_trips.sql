SELECT pickup_date, is_post_congestion_pricing, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       sum(cbd_congestion_fee) AS cbd_fee_revenue
FROM ({{clean_trips}}) GROUP BY ALL
