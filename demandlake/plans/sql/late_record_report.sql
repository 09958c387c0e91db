SELECT source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_year_month,
       CAST(year(pickup_datetime) * 12 + month(pickup_datetime)
            - (CAST(substr(source_month, 1, 4) AS INTEGER) * 12 + CAST(substr(source_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_off,
       count(*) AS row_count
FROM ({{raw_trips}}) WHERE strftime(pickup_datetime, '%Y-%m') <> source_month GROUP BY ALL
