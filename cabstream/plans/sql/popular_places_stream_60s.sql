-- Busy cells when events are lost to windows that ended 60 seconds before the greatest event time of earlier minutes.
WITH e AS (
  SELECT DISTINCT ride_id, is_start, epoch_us(arrival_time) // 60000000 AS minute, epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) AS happened,
         start_lon::DOUBLE AS x1, start_lat::DOUBLE AS y1, end_lon::DOUBLE AS x2, end_lat::DOUBLE AS y2
  FROM ride_events
), m AS (
  SELECT minute, max(max(happened)) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS watermark FROM e GROUP BY minute
), c AS (
  SELECT is_start, watermark, (happened // 300000000 - k) * 300000000 AS ws,
         floor((74.05::DOUBLE - abs(CASE WHEN is_start THEN x1 ELSE x2 END)) / 0.0014::DOUBLE)::INT AS x,
         floor((41::DOUBLE - CASE WHEN is_start THEN y1 ELSE y2 END) / 0.00125::DOUBLE)::INT AS y
  FROM e JOIN m USING (minute), range(3) AS steps(k)
  WHERE x1 BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND x2 BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND y1 BETWEEN 40.5::DOUBLE AND 41::DOUBLE AND y2 BETWEEN 40.5::DOUBLE AND 41::DOUBLE
)
SELECT x + 250 * y AS cell, (-(74.05::DOUBLE - 0.0014::DOUBLE * x - 0.0007::DOUBLE))::FLOAT AS lon, (41::DOUBLE - 0.00125::DOUBLE * y - 0.000625::DOUBLE)::FLOAT AS lat,
       make_timestamptz(ws) AS window_start, make_timestamptz(ws + 900000000) AS window_end, is_start,
       count(*) FILTER (WHERE watermark IS NULL OR ws + 900000000 > watermark) AS pop_cnt, count(*) FILTER (WHERE ws + 900000000 <= watermark) AS late_cnt
FROM c GROUP BY x, y, ws, is_start HAVING pop_cnt > 20
