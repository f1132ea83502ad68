-- Busy grid cells per sliding 15-minute window (slide 5 minutes), counts above 20.
WITH located AS (
  SELECT DISTINCT ride_id, is_start, epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) AS t,
         CASE WHEN is_start THEN CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER)
              ELSE CAST(floor((74.05::DOUBLE - abs(CAST(end_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(end_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) END AS cell
  FROM ride_events
  WHERE (CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat))
    AND (CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat))
), win AS (
  SELECT cell, is_start, (floor(t / 300000000) - k) * 300000000 AS ws
  FROM located, range(3) AS r(k)
)
SELECT cell, CAST(-(74.05::DOUBLE - 0.0014::DOUBLE * CAST((cell) % 250 AS DOUBLE) - 0.0007::DOUBLE) AS FLOAT) AS lon, CAST(41.0::DOUBLE - 0.00125::DOUBLE * CAST(floor((cell) / 250) AS DOUBLE) - 0.000625::DOUBLE AS FLOAT) AS lat,
       (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws AS BIGINT))) AS window_start, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws + 900000000 AS BIGINT))) AS window_end,
       is_start, count(*) AS pop_cnt
FROM win
GROUP BY cell, is_start, ws
HAVING count(*) > 20
