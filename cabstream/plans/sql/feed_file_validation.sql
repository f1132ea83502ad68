-- Lines read, accepted and rejected per raw file.
WITH rl AS (SELECT * FROM feed_lines WHERE feed = 'rides'),
fl AS (SELECT * FROM feed_lines WHERE feed = 'fares'),
parsed AS (
  SELECT file, line_no, string_split(line, ',') AS f FROM rl
), checked AS (
  SELECT * FROM parsed
  WHERE len(f) = 11 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND f[2] IN ('START', 'END')
    AND (regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
    AND (f[5] = '' OR f[5] = 'NaN' OR regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (f[6] = '' OR f[6] = 'NaN' OR regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (f[7] = '' OR f[7] = 'NaN' OR regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (f[8] = '' OR f[8] = 'NaN' OR regexp_full_match(f[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS SMALLINT) IS NOT NULL) AND (regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL)
), rides AS (
  SELECT file, line_no, CAST(f[1] AS BIGINT) AS ride_id, f[2] = 'START' AS is_start,
         CASE WHEN f[2] = 'START' THEN (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) ELSE (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) END AS start_time,
         CASE WHEN f[2] = 'START' THEN (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) ELSE (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) END AS end_time,
         CASE WHEN f[5] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[5] AS FLOAT) END AS start_lon, CASE WHEN f[6] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[6] AS FLOAT) END AS start_lat,
         CASE WHEN f[7] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[7] AS FLOAT) END AS end_lon, CASE WHEN f[8] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[8] AS FLOAT) END AS end_lat,
         CAST(f[9] AS SMALLINT) AS passenger_cnt, CAST(f[10] AS BIGINT) AS taxi_id,
         CAST(f[11] AS BIGINT) AS driver_id, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) AS event_time
  FROM checked
),
fparsed AS (
  SELECT file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM fl
), fchecked AS (
  SELECT * FROM fparsed
  WHERE len(f) = 8 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
    AND (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND (f[6] = '' OR regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (f[7] = '' OR regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND regexp_full_match(f[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), fares AS (
  SELECT file, line_no, CAST(f[1] AS BIGINT) AS ride_id, CAST(f[2] AS BIGINT) AS taxi_id,
         CAST(f[3] AS BIGINT) AS driver_id, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) AS start_time, f[5] AS payment_type,
         CASE WHEN f[6] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[6] AS FLOAT) END AS tip, CASE WHEN f[7] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[7] AS FLOAT) END AS tolls, TRY_CAST(f[8] AS FLOAT) AS total_fare,
         (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) AS BIGINT))) AS event_time
  FROM fchecked
),
ok AS (SELECT file FROM rides UNION ALL SELECT file FROM fares),
okc AS (SELECT file, count(*) AS valid FROM ok GROUP BY file),
tot AS (SELECT feed, file, count(*) AS lines FROM feed_lines GROUP BY feed, file)
SELECT tot.feed, tot.file, tot.lines, coalesce(okc.valid, 0) AS valid, tot.lines - coalesce(okc.valid, 0) AS invalid
FROM tot LEFT JOIN okc ON tot.file = okc.file
