WITH variants AS (SELECT unnest(['none', 'fare', 'distance', 'passengers', 'time_order', 'pickup_zone', 'dropoff_zone', 'source_month']) AS v),
kept AS (
    SELECT v, pickup_zone_id AS zone, CAST(pickup_datetime AS DATE) AS day, count(*) AS n
    FROM variants JOIN ({{rules}}) ON (ok_fare OR v = 'fare') AND (ok_distance OR v = 'distance') AND (ok_passengers OR v = 'passengers')
        AND (ok_time_order OR v = 'time_order') AND (ok_pickup_zone OR v = 'pickup_zone')
        AND (ok_dropoff_zone OR v = 'dropoff_zone') AND (ok_source_month OR v = 'source_month')
    GROUP BY ALL),
zones AS (SELECT v, zone, avg(n) FILTER (WHERE day < DATE '2025-01-05') AS b, avg(n) FILTER (WHERE day >= DATE '2025-01-05') AS a
          FROM kept WHERE zone IS NOT NULL GROUP BY ALL),
totals AS (SELECT v, coalesce((SELECT sum(n) FROM kept k WHERE k.v = x.v), 0) AS kept_rows,
                  coalesce((SELECT sum(b) FROM zones z WHERE z.v = x.v), 0.0) AS b,
                  coalesce((SELECT sum(a) FROM zones z WHERE z.v = x.v), 0.0) AS a FROM variants x)
SELECT v AS rule_left_out, CAST(kept_rows AS BIGINT) AS kept_rows, b AS total_before, a AS total_after,
       CASE WHEN b <> 0 THEN round_even(100.0 * (a - b) / b, 1) + 0.0 END AS pct_change FROM totals
