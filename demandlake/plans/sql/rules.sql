-- The seven validity rules as booleans that are false (not NULL) when an operand is NULL.
SELECT *,
       coalesce(fare_amount > 0, false) AS ok_fare,
       coalesce(trip_distance > 0, false) AS ok_distance,
       coalesce(passenger_count > 0, false) AS ok_passengers,
       coalesce(dropoff_datetime > pickup_datetime, false) AS ok_time_order,
       coalesce(pickup_zone_id BETWEEN 1 AND 263, false) AS ok_pickup_zone,
       coalesce(dropoff_zone_id BETWEEN 1 AND 263, false) AS ok_dropoff_zone,
       coalesce(strftime(pickup_datetime, '%Y-%m') = source_month, false) AS ok_source_month
FROM ({{raw_trips}})
