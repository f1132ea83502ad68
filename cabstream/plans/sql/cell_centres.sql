-- Centres of every cell touched by cleansed rides.
WITH kept AS (SELECT * FROM ride_events WHERE (CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat))
    AND (CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat))),
cells AS (
  SELECT CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS cell FROM kept
  UNION
  SELECT CAST(floor((74.05::DOUBLE - abs(CAST(end_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(end_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS cell FROM kept
)
SELECT cell, CAST(-(74.05::DOUBLE - 0.0014::DOUBLE * CAST((cell) % 250 AS DOUBLE) - 0.0007::DOUBLE) AS FLOAT) AS lon, CAST(41.0::DOUBLE - 0.00125::DOUBLE * CAST(floor((cell) / 250) AS DOUBLE) - 0.000625::DOUBLE AS FLOAT) AS lat FROM cells
