-- Rows read, distinct events and cleansed events of the ride cleansing job.
SELECT 'read' AS stage, count(*) AS rows FROM ride_events
UNION ALL
SELECT 'distinct', count(*) FROM (SELECT DISTINCT ride_id, is_start FROM ride_events)
UNION ALL
SELECT 'cleansed', count(*) FROM (SELECT DISTINCT ride_id, is_start FROM ride_events WHERE (CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat))
    AND (CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat)))
