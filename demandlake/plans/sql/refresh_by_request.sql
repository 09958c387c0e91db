-- Each request's months (NULL or empty: the default six, repeats kept); a month with no file fails it.
WITH req AS (
    SELECT request_id,
           CASE WHEN months IS NULL OR len(months) = 0
                THEN ['2024-10', '2024-11', '2024-12', '2025-01', '2025-02', '2025-03'] ELSE months END AS months
    FROM refresh_requests),
per_month AS (
    SELECT source_month, count(*) AS raw_n,
           count_if(ok_fare AND ok_distance AND ok_passengers AND ok_time_order AND ok_pickup_zone AND ok_dropoff_zone AND ok_source_month) AS clean_n
    FROM ({{rules}}) GROUP BY ALL),
listed AS (SELECT request_id, unnest(months) AS month FROM req),
joined AS (SELECT l.request_id, p.raw_n, p.clean_n FROM listed l LEFT JOIN per_month p ON p.source_month = l.month),
agg AS (SELECT request_id, count_if(raw_n IS NULL) AS missing, sum(raw_n) AS raw_n, sum(clean_n) AS clean_n FROM joined GROUP BY ALL)
SELECT request_id, CASE WHEN missing > 0 THEN 'failed' ELSE 'ok' END AS status,
       CAST(CASE WHEN missing = 0 THEN raw_n END AS BIGINT) AS raw_count,
       CAST(CASE WHEN missing = 0 THEN clean_n END AS BIGINT) AS clean_count,
       CAST(CASE WHEN missing = 0 THEN raw_n - clean_n END AS BIGINT) AS rejected_count
FROM agg
