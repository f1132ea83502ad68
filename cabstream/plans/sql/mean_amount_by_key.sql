-- Per key: readings with an amount and their exact mean.
WITH d AS (SELECT DISTINCT * FROM readings)
SELECT key, count(amount) AS n,
       CASE WHEN count(amount) > 0 THEN CAST(sum(CAST(amount AS HUGEINT)) AS DOUBLE) / count(amount) END AS mean_amount
FROM d GROUP BY key
