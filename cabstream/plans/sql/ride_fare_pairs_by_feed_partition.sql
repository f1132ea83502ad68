-- A ride has one fare at most: it pairs with the last event that came before it, else with the first one after it.
WITH r AS (
  SELECT DISTINCT ride_id, is_start, seq, arrival_time, source_partition FROM ride_events
), f AS (
  SELECT DISTINCT ride_id, arrival_time, source_partition FROM ride_fares
), near AS (
  SELECT r.*, f.ride_id IS NOT NULL AND row_number() OVER (PARTITION BY r.ride_id ORDER BY r.arrival_time > f.arrival_time,
    CASE WHEN r.arrival_time > f.arrival_time THEN 1 ELSE -1 END * epoch_us(r.arrival_time),
    CASE WHEN r.arrival_time > f.arrival_time THEN 1 ELSE -1 END * r.seq) = 1 AS paired
  FROM r LEFT JOIN f ON r.ride_id = f.ride_id
)
SELECT 'rides' AS feed, source_partition, count(*) AS rows, count(*) FILTER (WHERE paired) AS pairs FROM near GROUP BY source_partition
UNION ALL
SELECT 'fares', source_partition, count(*), count(*) FILTER (WHERE ride_id IN (SELECT ride_id FROM r)) FROM f GROUP BY source_partition
