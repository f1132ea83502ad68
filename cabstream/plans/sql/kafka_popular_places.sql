-- Popular places from ride lines on the rides topic: first message per event by (partition, offset).
WITH lines AS (
  SELECT CAST(partition AS VARCHAR) AS file, "offset" AS line_no, partition, "offset",
         try(decode(value)) AS line
  FROM topic_messages WHERE topic = 'rides' AND value IS NOT NULL
), lines_ok AS (SELECT * FROM lines WHERE line IS NOT NULL), parsed AS (
  SELECT CAST(file AS BIGINT) AS file, line_no, string_split(line, ',') AS f FROM lines_ok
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
), firsts AS (
  SELECT * FROM rides QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY file, line_no) = 1
), located AS (
  SELECT ride_id, is_start, epoch_us(event_time) AS t,
         CASE WHEN is_start THEN CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER)
              ELSE CAST(floor((74.05::DOUBLE - abs(CAST(end_lon AS DOUBLE))) / 0.0014::DOUBLE) + 250 * floor((41.0::DOUBLE - CAST(end_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) END AS cell
  FROM firsts
  WHERE (CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(start_lon) AND NOT isnan(start_lat))
    AND (CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE AND NOT isnan(end_lon) AND NOT isnan(end_lat))
), win AS (
  SELECT cell, is_start, (floor(t / 300000000) - k) * 300000000 AS ws
  FROM located, range(3) AS r(k)
)
SELECT cell, CAST(-(74.05::DOUBLE - 0.0014::DOUBLE * CAST((cell) % 250 AS DOUBLE) - 0.0007::DOUBLE) AS FLOAT) AS lon, CAST(41.0::DOUBLE - 0.00125::DOUBLE * CAST(floor((cell) / 250) AS DOUBLE) - 0.000625::DOUBLE AS FLOAT) AS lat,
       (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws AS BIGINT))) AS window_start, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(ws + 900000000 AS BIGINT))) AS window_end,
       is_start, count(*) AS pop_cnt
FROM win
GROUP BY cell, is_start, ws
HAVING count(*) > 20
