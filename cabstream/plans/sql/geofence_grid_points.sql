-- Inside flags and grid cells of both points of every distinct event.
SELECT DISTINCT ride_id, is_start,
       coalesce((CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat)), false) AS start_inside,
       coalesce((CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat)), false) AS end_inside,
       CASE WHEN (CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat)) THEN CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) END AS start_cell,
       CASE WHEN (CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat)) THEN CAST(floor((74.05::DOUBLE - abs(CAST(end_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(end_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) END AS end_cell
FROM ride_events
