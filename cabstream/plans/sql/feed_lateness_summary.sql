-- Per feed and partition: rows, rows late under a 60-second bound, largest lag among them.
WITH u AS (
  SELECT DISTINCT 'rides' AS feed, ride_id, is_start, source_partition, seq, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM ride_events
  UNION ALL
  SELECT DISTINCT 'fares', ride_id, NULL, source_partition, seq, start_time FROM ride_fares
), m AS (
  SELECT *, epoch_us(max(event_time) OVER (PARTITION BY feed, source_partition ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(event_time) AS lag_us
  FROM u
)
SELECT feed, source_partition, count(*) AS rows,
       count(*) FILTER (WHERE lag_us >= 60000000) AS late_rows,
       max(lag_us / 1000000.0) FILTER (WHERE lag_us >= 60000000) AS max_lag_seconds
FROM m GROUP BY feed, source_partition
