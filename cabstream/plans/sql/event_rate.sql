-- Delivered ride rows per arrival minute and per second.
WITH b AS (SELECT floor(epoch_us(arrival_time) / 60000000) * 60000000 AS ws, count(*) AS cnt FROM ride_events GROUP BY 1)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws AS BIGINT))) AS window_start, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws + 60000000 AS BIGINT))) AS window_end, cnt, cnt / 60.0 AS rate FROM b
