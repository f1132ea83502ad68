-- Fare lines the parser rejects.
WITH lines AS (SELECT * FROM feed_lines WHERE feed = 'fares'), parsed AS (
  SELECT file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lines
), checked AS (
  SELECT * FROM parsed
  WHERE len(f) = 8 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
    AND (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND (f[6] = '' OR regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (f[7] = '' OR regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND regexp_full_match(f[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), fares AS (
  SELECT file, line_no, CAST(f[1] AS BIGINT) AS ride_id, CAST(f[2] AS BIGINT) AS taxi_id,
         CAST(f[3] AS BIGINT) AS driver_id, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) AS start_time, f[5] AS payment_type,
         CASE WHEN f[6] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[6] AS FLOAT) END AS tip, CASE WHEN f[7] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[7] AS FLOAT) END AS tolls, TRY_CAST(f[8] AS FLOAT) AS total_fare,
         (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) AS event_time
  FROM checked
)
SELECT l.file, l.line_no, l.line FROM lines l ANTI JOIN fares r ON l.file = r.file AND l.line_no = r.line_no
