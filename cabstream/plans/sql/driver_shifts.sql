-- A shift goes on until a ride starts 30 minutes or more after all earlier rides of the driver have ended.
WITH r AS (
  SELECT DISTINCT ride_id, driver_id, start_time, end_time FROM ride_events WHERE NOT is_start AND end_time >= start_time
), o AS (
  SELECT *, max(end_time) OVER (PARTITION BY driver_id ORDER BY start_time, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM r
), n AS (
  SELECT *, count(*) FILTER (WHERE busy IS NULL OR start_time >= busy + INTERVAL 30 MINUTE)
            OVER (PARTITION BY driver_id ORDER BY start_time, ride_id ROWS UNBOUNDED PRECEDING) AS shift FROM o
)
SELECT driver_id, min(start_time) AS shift_start, max(end_time) AS shift_end, count(*) AS rides,
       coalesce(sum(total_fare::DOUBLE), 0) AS takings, coalesce(sum(tip::DOUBLE), 0) AS tips
FROM n LEFT JOIN (SELECT DISTINCT ride_id, total_fare, tip FROM ride_fares) f USING (ride_id)
GROUP BY driver_id, shift
