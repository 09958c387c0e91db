SELECT z.Borough AS borough, c.is_post_congestion_pricing, count(*) AS trip_count,
       CASE WHEN count_if(c.tip_amount IS NOT NULL AND c.fare_amount IS NOT NULL) > 0 THEN
            sum(c.tip_amount) FILTER (WHERE c.tip_amount IS NOT NULL AND c.fare_amount IS NOT NULL)
            / nullif(sum(c.fare_amount) FILTER (WHERE c.tip_amount IS NOT NULL AND c.fare_amount IS NOT NULL), 0) END AS tip_rate
FROM ({{clean_trips}}) c LEFT JOIN ({{zones}}) z ON z.zone_id = c.pickup_zone_id
WHERE c.payment_type = 1 GROUP BY ALL
