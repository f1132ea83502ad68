-- Per key, consecutive groups of exactly ten readings by reading_id; the remainder is held.
WITH d AS (SELECT DISTINCT reading_id, key FROM readings),
r AS (
  SELECT *, (row_number() OVER (PARTITION BY key ORDER BY reading_id) - 1) // 10 + 1 AS batch_no,
         count(*) OVER (PARTITION BY key) AS total
  FROM d
)
SELECT key, CAST(batch_no AS BIGINT) AS batch_no, list(reading_id ORDER BY reading_id) AS reading_ids
FROM r WHERE batch_no <= total // 10
GROUP BY key, batch_no
