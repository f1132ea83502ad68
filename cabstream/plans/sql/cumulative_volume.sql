-- Delivered ride rows per arrival minute and the running total.
WITH b AS (SELECT floor(epoch_us(arrival_time) / 60000000) * 60000000 AS bs, count(*) AS rows FROM ride_events GROUP BY 1)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(bs AS BIGINT))) AS bucket_start, rows,
       CAST(sum(rows) OVER (ORDER BY bs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM b
