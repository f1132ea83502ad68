-- Each START ride with its driver's profile status, null when missing.
WITH s AS (SELECT DISTINCT ride_id, driver_id FROM ride_events WHERE is_start)
SELECT s.ride_id, s.driver_id, map_extract_value(l.fields, 'status') AS status
FROM s LEFT JOIN lookup_store l ON l.key = 'driver:' || CAST(s.driver_id AS VARCHAR)
