SELECT 'clean_trips' AS table_name, count(*) AS row_count FROM ({{clean_trips}})
UNION ALL SELECT 'zone_hourly_metrics', count(*) FROM ({{zone_hourly_metrics}})
UNION ALL SELECT 'demand_shift_by_zone', count(*) FROM ({{demand_shift_by_zone}})
UNION ALL SELECT 'monthly_cbd_fee_summary', count(*) FROM ({{monthly_fee_summary}})
