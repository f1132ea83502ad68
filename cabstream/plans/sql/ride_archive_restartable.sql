-- The archive holds every delivered ride row once, copies included.
SELECT ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt,
       taxi_id, driver_id, arrival_time, source_partition, seq
FROM ride_events
