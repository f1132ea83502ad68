-- Per hour, the driver with the largest tip total (lowest id on ties).
WITH f AS (SELECT DISTINCT ride_id, driver_id, start_time, tip FROM ride_fares),
tips AS (
  SELECT floor(epoch_us(start_time) / 3600000000) * 3600000000 AS ws, driver_id, sum(CAST(tip AS DOUBLE)) AS tips
  FROM f GROUP BY 1, 2
)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws + 3600000000 AS BIGINT))) AS window_end, driver_id, tips
FROM tips
QUALIFY row_number() OVER (PARTITION BY ws ORDER BY tips DESC, driver_id) = 1
