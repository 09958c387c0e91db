SELECT coalesce(sum(avg_daily_trips_before), 0.0) AS total_before, coalesce(sum(avg_daily_trips_after), 0.0) AS total_after,
       CASE WHEN coalesce(sum(avg_daily_trips_before), 0.0) <> 0 THEN
            round_even(100.0 * (sum(avg_daily_trips_after) - sum(avg_daily_trips_before)) / sum(avg_daily_trips_before), 1) + 0.0
       END AS pct_change
FROM ({{demand_shift_by_zone}})
