SELECT CAST(row_number() OVER (ORDER BY borough) AS INTEGER) AS position, borough
FROM (SELECT DISTINCT borough FROM ({{demand_shift_by_zone}}) WHERE borough IS NOT NULL)
