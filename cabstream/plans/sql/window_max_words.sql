-- Per 4-second arrival window: greatest word, n of the first row, n of the greatest word's row.
WITH w AS (SELECT *, floor(epoch_us(arrival_time) / 4000000) * 4000000 AS ws FROM word_stream),
agg AS (SELECT ws, max(word) AS max_word, arg_min(n, seq) AS first_n FROM w GROUP BY ws),
best AS (
  SELECT w.ws, w.n AS max_by_n FROM w JOIN agg ON w.ws = agg.ws AND w.word = agg.max_word
  QUALIFY row_number() OVER (PARTITION BY w.ws ORDER BY w.seq) = 1
)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(agg.ws AS BIGINT))) AS window_start, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(agg.ws + 4000000 AS BIGINT))) AS window_end, max_word, first_n, max_by_n
FROM agg JOIN best ON agg.ws = best.ws
