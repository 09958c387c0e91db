WITH copies AS (
    SELECT source_month, count(*) AS k FROM ({{raw_trips}})
    GROUP BY vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
             pickup_zone_id, dropoff_zone_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
             improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, source_month)
SELECT source_month, CAST(sum(k) AS BIGINT) AS raw_rows, count(*) AS distinct_rows,
       CAST(sum(k) - count(*) AS BIGINT) AS repeated_rows, CAST(max(k) AS BIGINT) AS max_copies
FROM copies GROUP BY source_month
