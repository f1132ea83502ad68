-- Fares per UTC day and payment type, with totals over either and both.
SELECT day, payment, count(*) AS fares, sum(total_fare::DOUBLE) AS revenue, sum(tip::DOUBLE) AS tips, sum(tolls::DOUBLE) AS tolls
FROM (SELECT DISTINCT ride_id, (start_time AT TIME ZONE 'UTC')::DATE AS day, upper(trim(payment_type, ' ')) AS payment, total_fare, tip, tolls FROM ride_fares)
GROUP BY CUBE (day, payment)
