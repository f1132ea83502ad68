-- Distinct words keyed by the 32-bit polynomial hash over UTF-16 units, times 12.
WITH d AS (SELECT DISTINCT word FROM word_stream),
cp AS (
  SELECT word, list_transform(range(length(word)), lambda i: unicode(substr(word, i + 1, 1))) AS cps FROM d
),
units AS (
  SELECT word, flatten(list_transform(cps, lambda c: CASE WHEN c > 65535
      THEN [55296 + ((c - 65536) // 1024), 56320 + ((c - 65536) % 1024)] ELSE [c] END)) AS u
  FROM cp
),
h AS (
  SELECT word, list_reduce(u, lambda acc, x: (acc * 31 + x) % 4294967296, CAST(0 AS BIGINT)) AS h FROM units
),
s AS (SELECT word, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS hs FROM h),
m AS (SELECT word, ((hs * 12) % 4294967296 + 4294967296) % 4294967296 AS x FROM s)
SELECT word, CAST(CASE WHEN x >= 2147483648 THEN x - 4294967296 ELSE x END AS INTEGER) AS fingerprint FROM m
