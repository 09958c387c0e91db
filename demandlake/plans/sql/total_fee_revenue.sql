SELECT coalesce(sum(total_cbd_fee_revenue), 0.0) AS total_cbd_fee_revenue FROM ({{monthly_fee_summary}})
