-- Clean trips: rows passing all seven rules, with duration, calendar columns and the period flag.
SELECT vendor_id, pickup_datetime, dropoff_datetime,
       round(date_diff('second', pickup_datetime, dropoff_datetime) / 60.0, 2) AS trip_duration_minutes,
       passenger_count, trip_distance, pickup_zone_id, dropoff_zone_id, payment_type, fare_amount, tip_amount,
       tolls_amount, total_amount, congestion_surcharge, cbd_congestion_fee,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       strftime(pickup_datetime, '%Y-%m') AS pickup_year_month,
       CAST(pickup_datetime AS DATE) >= DATE '2025-01-05' AS is_post_congestion_pricing
FROM ({{rules}})
WHERE ok_fare AND ok_distance AND ok_passengers AND ok_time_order AND ok_pickup_zone AND ok_dropoff_zone AND ok_source_month
