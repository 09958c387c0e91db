SELECT pickup_zone_id, borough, zone_name, avg_daily_trips_before, avg_daily_trips_after, pct_change FROM ({{filtered_shift}})
