-- Per pickup cell, the longest finished ride (lowest seq among ties).
WITH finished AS (
  SELECT DISTINCT ride_id, seq, taxi_id, driver_id, start_time, end_time,
         CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 60000000) AS INTEGER) AS minutes,
         CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS start_cell
  FROM ride_events
  WHERE NOT is_start AND (CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat))
    AND (CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat))
    AND end_time >= start_time
)
SELECT start_cell, minutes AS max_minutes, ride_id, taxi_id, driver_id, start_time, end_time
FROM finished
QUALIFY row_number() OVER (PARTITION BY start_cell ORDER BY minutes DESC, seq) = 1
