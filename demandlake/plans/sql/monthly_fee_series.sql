SELECT CAST(row_number() OVER (ORDER BY pickup_year_month) AS INTEGER) AS position, pickup_year_month,
       total_cbd_fee_revenue, pct_trips_charged_cbd_fee
FROM ({{monthly_fee_summary}})
