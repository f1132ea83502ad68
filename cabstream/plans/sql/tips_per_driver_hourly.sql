-- Tip totals and fare counts per driver and hour.
WITH f AS (SELECT DISTINCT ride_id, driver_id, start_time, tip FROM ride_fares),
g AS (
  SELECT floor(epoch_us(start_time) / 3600000000) * 3600000000 AS ws, driver_id,
         sum(CAST(tip AS DOUBLE)) AS tips, count(*) AS fares
  FROM f GROUP BY 1, 2
)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws AS BIGINT))) AS window_start, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws + 3600000000 AS BIGINT))) AS window_end, driver_id, tips, fares FROM g
