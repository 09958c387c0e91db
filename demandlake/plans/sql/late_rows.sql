SELECT pickup_zone_id, pickup_datetime, source_month,
       CAST(year(pickup_datetime) * 12 + month(pickup_datetime)
            - (CAST(substr(source_month, 1, 4) AS INTEGER) * 12 + CAST(substr(source_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_off
FROM ({{raw_trips}}) WHERE strftime(pickup_datetime, '%Y-%m') <> source_month
