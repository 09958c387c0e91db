SELECT source_month, count(*) AS raw_rows,
       CAST(count_if(ok_fare AND ok_distance AND ok_passengers AND ok_time_order AND ok_pickup_zone AND ok_dropoff_zone AND ok_source_month) AS BIGINT) AS clean_rows,
       CAST(count_if(NOT ok_fare) AS BIGINT) AS fail_fare, CAST(count_if(NOT ok_distance) AS BIGINT) AS fail_distance,
       CAST(count_if(NOT ok_passengers) AS BIGINT) AS fail_passengers, CAST(count_if(NOT ok_time_order) AS BIGINT) AS fail_time_order,
       CAST(count_if(NOT ok_pickup_zone) AS BIGINT) AS fail_pickup_zone, CAST(count_if(NOT ok_dropoff_zone) AS BIGINT) AS fail_dropoff_zone,
       CAST(count_if(NOT ok_source_month) AS BIGINT) AS fail_source_month
FROM ({{rules}}) GROUP BY source_month
