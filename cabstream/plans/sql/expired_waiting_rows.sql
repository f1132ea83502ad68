-- Waiting rows whose ride got no other row within two hours, judged at its next row or at the last arrival of all.
WITH u AS (
  SELECT DISTINCT ride_id, seq, arrival_time, 0 AS side FROM (SELECT DISTINCT ride_id, is_start, seq, arrival_time FROM ride_events)
  UNION ALL
  SELECT DISTINCT ride_id, seq, arrival_time, 1 AS side FROM ride_fares
), l AS (
  SELECT *, lag(side) OVER w AS prev_side, lag(arrival_time) OVER w AS prev_arrival,
         lead(arrival_time) OVER w AS next_arrival
  FROM u WINDOW w AS (PARTITION BY ride_id ORDER BY arrival_time, side, seq)
), r AS (
  SELECT *, sum(CASE WHEN prev_side IS NULL OR prev_side = side
                       OR epoch_us(arrival_time) - epoch_us(prev_arrival) > 7200000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ride_id ORDER BY arrival_time, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM l
), p AS (SELECT *, row_number() OVER (PARTITION BY ride_id, run ORDER BY arrival_time, side, seq) AS pos FROM r)
SELECT ride_id, side, seq, arrival_time FROM p
WHERE pos % 2 = 1 AND epoch_us(coalesce(next_arrival, (SELECT max(arrival_time) FROM u))) - epoch_us(arrival_time) > 7200000000
