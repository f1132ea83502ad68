-- Each taxi's latest event.
WITH seen AS (
  SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS since FROM ride_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY since DESC, start_time DESC, is_start, ride_id DESC) AS place FROM seen
)
SELECT taxi_id, driver_id, ride_id, is_start AS occupied, since,
       CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
       CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
FROM ranked WHERE place = 1
