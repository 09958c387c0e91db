-- A fresh landing area: every listed month is copied once, in request order, with its file's row count.
WITH listed(position, month) AS (VALUES (1, '2024-10'), (2, '2024-11'), (3, '2024-12'), (4, '2025-01'), (5, '2025-02'), (6, '2025-03')),
files AS (SELECT source_month, count(*) AS n
          FROM (SELECT source_month FROM taxi_trips UNION ALL SELECT source_month FROM taxi_trips_legacy) GROUP BY ALL)
SELECT CAST(position AS INTEGER) AS position, month, 'landed' AS action, n AS row_count
FROM listed JOIN files ON files.source_month = listed.month
