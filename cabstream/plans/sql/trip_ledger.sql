-- One row per ride: its START, its END and its fare side by side.
SELECT ride_id, s.seq IS NOT NULL AS has_start, e.seq IS NOT NULL AS has_end, f.seq IS NOT NULL AS has_fare,
       coalesce(e.taxi_id, s.taxi_id, f.taxi_id) AS taxi_id, coalesce(e.driver_id, s.driver_id, f.driver_id) AS driver_id,
       coalesce(e.start_time, s.start_time, f.start_time) AS start_time, e.end_time AS end_time,
       coalesce(e.start_lon, s.start_lon) AS start_lon, coalesce(e.start_lat, s.start_lat) AS start_lat,
       coalesce(e.end_lon, s.end_lon) AS end_lon, coalesce(e.end_lat, s.end_lat) AS end_lat,
       coalesce(e.passenger_cnt, s.passenger_cnt) AS passenger_cnt, f.payment_type, f.tip, f.tolls, f.total_fare
FROM (SELECT DISTINCT * FROM ride_events WHERE is_start) s
FULL JOIN (SELECT DISTINCT * FROM ride_events WHERE NOT is_start) e USING (ride_id)
FULL JOIN (SELECT DISTINCT * FROM ride_fares) f USING (ride_id)
