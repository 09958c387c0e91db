-- Raw trips of the listed months in the common schema: both layouts, columns matched by name.
SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime, TRY_CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance, TRY_CAST(RatecodeID AS BIGINT) AS rate_code_id, store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS pickup_zone_id, CAST(DOLocationID AS BIGINT) AS dropoff_zone_id,
       CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee, source_month
FROM taxi_trips WHERE {{month_filter}}
UNION ALL
SELECT CAST(VendorID AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP), CAST(tpep_dropoff_datetime AS TIMESTAMP),
       TRY_CAST(passenger_count AS BIGINT), CAST(trip_distance AS DOUBLE), TRY_CAST(RatecodeID AS BIGINT), store_and_fwd_flag,
       CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), CAST(payment_type AS BIGINT), fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       CAST(NULL AS DOUBLE), source_month
FROM taxi_trips_legacy WHERE {{month_filter}}
