-- Pair-once with waiting rows expiring after two hours of arrival time.
WITH u AS (
  SELECT DISTINCT ride_id, is_start, seq, arrival_time, 0 AS side FROM ride_events
  UNION ALL
  SELECT DISTINCT ride_id, CAST(NULL AS BOOLEAN), seq, arrival_time, 1 AS side FROM ride_fares
), l AS (
  SELECT *, lag(side) OVER w AS prev_side, lag(arrival_time) OVER w AS prev_arrival,
         lag(is_start) OVER w AS prev_is_start, lag(seq) OVER w AS prev_seq
  FROM u WINDOW w AS (PARTITION BY ride_id ORDER BY arrival_time, side, seq)
), r AS (
  SELECT *, sum(CASE WHEN prev_side IS NULL OR prev_side = side OR epoch_us(arrival_time) - epoch_us(prev_arrival) > 7200000000 THEN 1 ELSE 0 END) OVER (
           PARTITION BY ride_id ORDER BY arrival_time, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM l
), p AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id, run ORDER BY arrival_time, side, seq) AS pos FROM r
)
SELECT ride_id,
       CASE WHEN side = 1 THEN prev_is_start ELSE is_start END AS is_start,
       CASE WHEN side = 1 THEN prev_seq ELSE seq END AS ride_seq,
       CASE WHEN side = 1 THEN seq ELSE prev_seq END AS fare_seq,
       arrival_time AS paired_at
FROM p WHERE pos % 2 = 0
