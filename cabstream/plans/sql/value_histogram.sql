-- Distinct readings with an amount per bin of width 1000 (floor division).
WITH d AS (SELECT DISTINCT reading_id, amount FROM readings WHERE amount IS NOT NULL),
b AS (SELECT CASE WHEN amount < 0 AND amount % 1000 <> 0 THEN amount // 1000 - 1 ELSE amount // 1000 END AS bin FROM d)
SELECT CAST(bin AS BIGINT) AS bin, CAST(bin * 1000 AS BIGINT) AS bin_start, count(*) AS cnt FROM b GROUP BY bin
