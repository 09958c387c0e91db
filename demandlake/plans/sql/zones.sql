-- Lookup rows whose id reads as an integer once surrounding white space is ignored.
SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS zone_id, Borough, Zone FROM taxi_zones
WHERE TRY_CAST(trim(LocationID) AS BIGINT) IS NOT NULL
