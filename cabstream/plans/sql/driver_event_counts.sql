-- Distinct ride events per driver.
SELECT driver_id, count(*) AS cnt
FROM (SELECT DISTINCT ride_id, is_start, driver_id FROM ride_events)
GROUP BY driver_id
