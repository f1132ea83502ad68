-- Finished rides inside the area per pair of grid cells.
WITH r AS (
  SELECT DISTINCT ride_id, start_time, end_time, start_lon::DOUBLE AS x1, start_lat::DOUBLE AS y1, end_lon::DOUBLE AS x2, end_lat::DOUBLE AS y2
  FROM ride_events WHERE NOT is_start AND end_time >= start_time
)
SELECT (floor((74.05::DOUBLE - abs(x1)) / 0.0014::DOUBLE) + 250 * floor((41::DOUBLE - y1) / 0.00125::DOUBLE))::INT AS start_cell,
       (floor((74.05::DOUBLE - abs(x2)) / 0.0014::DOUBLE) + 250 * floor((41::DOUBLE - y2) / 0.00125::DOUBLE))::INT AS end_cell,
       count(*) AS rides, avg((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0::DOUBLE) AS mean_minutes,
       count(total_fare) AS fares, avg(total_fare::DOUBLE) AS mean_fare
FROM r LEFT JOIN (SELECT DISTINCT ride_id, total_fare FROM ride_fares) f USING (ride_id)
WHERE x1 BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND x2 BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
  AND y1 BETWEEN 40.5::DOUBLE AND 41::DOUBLE AND y2 BETWEEN 40.5::DOUBLE AND 41::DOUBLE
GROUP BY ALL
