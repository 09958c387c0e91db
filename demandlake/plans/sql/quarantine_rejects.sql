SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
       pickup_zone_id, dropoff_zone_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, source_month,
       list_filter([CASE WHEN NOT ok_fare THEN 'fare' END, CASE WHEN NOT ok_distance THEN 'distance' END,
                    CASE WHEN NOT ok_passengers THEN 'passengers' END, CASE WHEN NOT ok_time_order THEN 'time_order' END,
                    CASE WHEN NOT ok_pickup_zone THEN 'pickup_zone' END, CASE WHEN NOT ok_dropoff_zone THEN 'dropoff_zone' END,
                    CASE WHEN NOT ok_source_month THEN 'source_month' END], lambda x: x IS NOT NULL) AS failed_rules
FROM ({{rules}})
WHERE NOT (ok_fare AND ok_distance AND ok_passengers AND ok_time_order AND ok_pickup_zone AND ok_dropoff_zone AND ok_source_month)
