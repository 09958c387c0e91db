WITH t AS (SELECT pickup_zone_id, pickup_datetime, dropoff_datetime, fare_amount, trip_distance, fare_amount / trip_distance AS r
           FROM ({{clean_trips}})),
m AS (SELECT pickup_zone_id, max(r) FILTER (WHERE pos = ceil(0.5 * n)) AS zone_median
      FROM (SELECT pickup_zone_id, r, row_number() OVER (PARTITION BY pickup_zone_id ORDER BY r) AS pos,
                   count(*) OVER (PARTITION BY pickup_zone_id) AS n FROM t) GROUP BY ALL),
d AS (SELECT t.*, m.zone_median, abs(t.r - m.zone_median) AS dev FROM t JOIN m USING (pickup_zone_id)),
mad AS (SELECT pickup_zone_id, max(dev) FILTER (WHERE pos = ceil(0.5 * n)) AS zone_mad
        FROM (SELECT pickup_zone_id, dev, row_number() OVER (PARTITION BY pickup_zone_id ORDER BY dev) AS pos,
                     count(*) OVER (PARTITION BY pickup_zone_id) AS n FROM d) GROUP BY ALL)
SELECT d.pickup_zone_id, d.pickup_datetime, d.dropoff_datetime, d.fare_amount, d.trip_distance, d.r AS fare_per_mile,
       d.zone_median, mad.zone_mad
FROM d JOIN mad USING (pickup_zone_id) WHERE mad.zone_mad > 0 AND d.dev > 5 * mad.zone_mad
