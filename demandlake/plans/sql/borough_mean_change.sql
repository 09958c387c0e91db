WITH m AS (SELECT borough, avg(pct_change) AS mean_pct_change FROM ({{filtered_shift}}) GROUP BY borough)
SELECT CAST(row_number() OVER (ORDER BY mean_pct_change ASC NULLS LAST, borough) AS INTEGER) AS position,
       borough, mean_pct_change
FROM m
