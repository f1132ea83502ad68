-- Busy time is what each ride adds to its taxi's earlier rides of the hour; the most rides at once are found at some ride's start.
WITH rides AS (
  SELECT DISTINCT ride_id, taxi_id, start_time, end_time FROM ride_events WHERE NOT is_start AND end_time > start_time
), p AS (
  SELECT ride_id, taxi_id, h AS hour_start, greatest(start_time, h) AS a, least(end_time, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_time), date_trunc('hour', end_time - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h FROM rides)
), added AS (
  SELECT hour_start, taxi_id, greatest(0, epoch_us(b) - greatest(epoch_us(a), coalesce(max(epoch_us(b)) OVER
         (PARTITION BY hour_start, taxi_id ORDER BY a, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS us FROM p
), busy AS (
  SELECT hour_start, count(DISTINCT taxi_id) AS taxis, sum(us) / 6e7 AS busy_minutes FROM added GROUP BY hour_start
), peak AS (
  SELECT hour_start, max(n) AS peak_rides FROM (
    SELECT s.hour_start, s.a, count(*) AS n FROM (SELECT DISTINCT hour_start, a FROM p) s JOIN p ON p.hour_start = s.hour_start AND p.a <= s.a AND s.a < p.b GROUP BY ALL)
  GROUP BY hour_start
)
SELECT hour_start, taxis, busy_minutes, busy_minutes / (60 * taxis) AS utilisation, peak_rides FROM busy JOIN peak USING (hour_start)
