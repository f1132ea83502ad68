-- Per key by reading_id: mean of the last two values, 0.0 for the first two readings.
WITH d AS (SELECT DISTINCT * FROM readings WHERE value IS NOT NULL),
l AS (
  SELECT reading_id, key, value,
         row_number() OVER (PARTITION BY key ORDER BY reading_id) AS i,
         lag(value) OVER (PARTITION BY key ORDER BY reading_id) AS prev
  FROM d
)
SELECT reading_id, key, value, CASE WHEN i <= 2 THEN 0.0 ELSE (prev + value) / 2.0 END AS moving_avg FROM l
