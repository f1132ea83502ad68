-- Each ride's START event joined with its fare.
SELECT s.ride_id, s.taxi_id, s.driver_id, s.start_time, s.start_lon, s.start_lat, s.end_lon,
       s.end_lat, s.passenger_cnt, f.payment_type, f.tip, f.tolls, f.total_fare
FROM (SELECT DISTINCT * FROM ride_events WHERE is_start) s
JOIN (SELECT DISTINCT * FROM ride_fares) f ON s.ride_id = f.ride_id
