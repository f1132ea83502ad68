-- Started rides whose END had not arrived two hours after pickup (or when the START arrived, if later).
SELECT s.ride_id, s.taxi_id, s.driver_id, s.start_time, greatest(s.start_time + INTERVAL 2 HOUR, s.arrival_time) AS alert_time, e.arrival_time AS end_arrival
FROM (SELECT DISTINCT * FROM ride_events WHERE is_start) s
LEFT JOIN (SELECT DISTINCT ride_id, arrival_time FROM ride_events WHERE NOT is_start) e ON s.ride_id = e.ride_id
WHERE e.arrival_time IS NULL OR e.arrival_time > greatest(s.start_time + INTERVAL 2 HOUR, s.arrival_time)
