-- Hourly distinct ride events. A table of one file is one micro-batch, before which no watermark exists, so nothing is dropped.
WITH d AS (
  SELECT DISTINCT ride_id, is_start, floor(epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) / 3600000000) * 3600000000 AS ws
  FROM ride_events
)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws AS BIGINT))) AS window_start,
       (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws + 3600000000 AS BIGINT))) AS window_end,
       count(*) AS events, CAST(0 AS BIGINT) AS dropped
FROM d GROUP BY ws
