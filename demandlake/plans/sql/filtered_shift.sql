-- The demand shift restricted to zones with a borough and a before average of at least 5.
SELECT * FROM ({{demand_shift_by_zone}}) WHERE borough IS NOT NULL AND avg_daily_trips_before >= 5
