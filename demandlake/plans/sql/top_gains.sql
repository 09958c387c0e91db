SELECT CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, pickup_zone_id, zone_name ASC NULLS LAST) AS INTEGER) AS position,
       pickup_zone_id, borough, zone_name, avg_daily_trips_before, avg_daily_trips_after, pct_change
FROM ({{filtered_shift}}) QUALIFY position <= 10
