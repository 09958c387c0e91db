WITH trips AS (SELECT pickup_zone_id AS zone, pickup_year_month, total_amount, fare_amount / trip_distance AS per_mile FROM ({{clean_trips}})),
placed AS (SELECT t.*, z.Borough AS borough FROM trips t LEFT JOIN (SELECT DISTINCT zone_id, Borough FROM ({{zones}})) z ON z.zone_id = t.zone)
SELECT 'borough_month' AS level, borough, pickup_year_month, count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(per_mile) AS avg_fare_per_mile
FROM placed GROUP BY ALL
UNION ALL SELECT 'borough', borough, NULL, count(*), sum(total_amount), avg(per_mile) FROM placed GROUP BY borough
UNION ALL SELECT 'month', NULL, pickup_year_month, count(*), sum(total_amount), avg(per_mile) FROM trips GROUP BY pickup_year_month
UNION ALL SELECT 'total', NULL, NULL, count(*), sum(total_amount), avg(per_mile) FROM trips
