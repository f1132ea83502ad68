-- The ten-column ride view.
SELECT DISTINCT ride_id, taxi_id, driver_id, is_start, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time
FROM ride_events
