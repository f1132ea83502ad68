-- Running maximum duration per pickup cell by seq, and the ride holding it.
WITH finished AS (
  SELECT DISTINCT ride_id, seq, taxi_id, driver_id, start_time, end_time,
         CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 60000000) AS INTEGER) AS minutes,
         CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS start_cell
  FROM ride_events
  WHERE NOT is_start AND (CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat))
    AND (CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat))
    AND end_time >= start_time
), scored AS (
  SELECT f.*, max(CAST(minutes AS BIGINT) * 1000000000000 - seq) OVER (
           PARTITION BY start_cell ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM finished f
)
SELECT s.ride_id, s.seq, s.start_cell, s.minutes,
       CAST(floor((s.best + 999999999999) / 1000000000000) AS INTEGER) AS running_max, b.ride_id AS best_ride_id
FROM scored s JOIN finished b
  ON b.start_cell = s.start_cell
 AND b.seq = CAST(floor((s.best + 999999999999) / 1000000000000) AS BIGINT) * 1000000000000 - s.best
