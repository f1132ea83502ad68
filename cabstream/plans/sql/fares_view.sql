-- The eight-column fare view.
SELECT DISTINCT ride_id, taxi_id, driver_id, payment_type, tip, tolls, total_fare, start_time AS event_time
FROM ride_fares
