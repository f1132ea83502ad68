-- Distinct events numbered by event time, START before END, then ride_id.
WITH d AS (SELECT DISTINCT ride_id, is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM ride_events)
SELECT ride_id, is_start, event_time,
       row_number() OVER (ORDER BY event_time, CASE WHEN is_start THEN 0 ELSE 1 END, ride_id) AS pos
FROM d
