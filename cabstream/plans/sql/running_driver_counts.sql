-- After each distinct ride event, its driver's event count so far by seq.
WITH d AS (SELECT DISTINCT ride_id, is_start, seq, driver_id FROM ride_events)
SELECT ride_id, is_start, seq, driver_id,
       count(*) OVER (PARTITION BY driver_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM d
