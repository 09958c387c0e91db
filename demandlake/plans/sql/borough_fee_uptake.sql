WITH c AS (SELECT * FROM ({{clean_trips}}) WHERE is_post_congestion_pricing),
z AS (SELECT pickup_zone_id, count(*) AS n, count_if(coalesce(cbd_congestion_fee > 0, false)) AS k, sum(cbd_congestion_fee) AS fee
      FROM c GROUP BY pickup_zone_id),
b AS (SELECT zones.Borough AS borough, sum(n) AS n, sum(k) AS k, sum(fee) AS fee
      FROM z LEFT JOIN ({{zones}}) zones ON zones.zone_id = z.pickup_zone_id GROUP BY ALL)
SELECT borough, CAST(n AS BIGINT) AS total_trips, CAST(k AS BIGINT) AS trips_charged_cbd_fee, fee AS total_cbd_fee_revenue,
       round(100.0 * k / n, 1) + 0.0 AS pct_trips_charged_cbd_fee
FROM b
