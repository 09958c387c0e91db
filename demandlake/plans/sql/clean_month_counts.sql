SELECT pickup_year_month, count(*) AS row_count, count(DISTINCT pickup_date) AS trip_days
FROM ({{clean_trips}}) GROUP BY ALL
