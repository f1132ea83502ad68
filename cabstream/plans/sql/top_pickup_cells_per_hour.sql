-- Per hour of start time, the three busiest pickup cells by in-area START rides.
WITH s AS (
  SELECT DISTINCT ride_id, start_time, CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS cell
  FROM ride_events WHERE is_start AND (CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat))
    AND (CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat))
), c AS (
  SELECT floor(epoch_us(start_time) / 3600000000) * 3600000000 AS ws, cell, count(*) AS starts FROM s GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY starts DESC, cell) AS rank FROM c
)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws AS BIGINT))) AS window_start, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws + 3600000000 AS BIGINT))) AS window_end, CAST(rank AS INTEGER) AS rank, cell, starts
FROM r WHERE rank <= 3
