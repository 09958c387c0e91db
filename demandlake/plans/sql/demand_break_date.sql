-- Costs are compared as whole numbers over a common scale, so equal costs are equal.
WITH trips AS (SELECT pickup_zone_id AS zone, pickup_date AS day, count(*) AS n FROM ({{clean_trips}}) GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
series AS (SELECT z.zone, d.day, coalesce(t.n, 0) AS n FROM (SELECT DISTINCT zone FROM trips) z CROSS JOIN days d
           LEFT JOIN trips t ON t.zone = z.zone AND t.day = d.day),
splits AS (SELECT a.zone, d.day, count_if(a.day < d.day) AS n1, count_if(a.day >= d.day) AS n2, sum(a.n) FILTER (WHERE a.day < d.day) AS s1,
                  sum(a.n) FILTER (WHERE a.day >= d.day) AS s2, sum(a.n * a.n) AS q
           FROM series a CROSS JOIN days d WHERE d.day > DATE '2024-10-01' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY CAST((s1 * n2 - s2 * n1) ** 2 AS DOUBLE) / (n1 * n2) DESC, day) AS r FROM splits)
SELECT zone AS pickup_zone_id, day AS break_date, CAST(day - DATE '2025-01-05' AS INTEGER) AS days_from_start, s1 / n1 AS mean_before, s2 / n2 AS mean_after,
       1 - (q - s1 * s1 / n1 - s2 * s2 / n2) / nullif(q - (s1 + s2) * (s1 + s2) / 182, 0) AS explained_share
FROM ranked WHERE r = 1
