SELECT count(*) AS raw_count,
       CAST(count_if(ok_fare AND ok_distance AND ok_passengers AND ok_time_order AND ok_pickup_zone AND ok_dropoff_zone AND ok_source_month) AS BIGINT) AS clean_count,
       CAST(count(*) - count_if(ok_fare AND ok_distance AND ok_passengers AND ok_time_order AND ok_pickup_zone AND ok_dropoff_zone AND ok_source_month) AS BIGINT) AS rejected_count
FROM ({{rules}})
