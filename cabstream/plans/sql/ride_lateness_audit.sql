-- Distinct ride events audited per feed partition under a 60-second bound.
WITH d AS (SELECT DISTINCT ride_id, is_start, source_partition, seq, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM ride_events),
m AS (
  SELECT *, max(event_time) OVER (PARTITION BY source_partition ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM d
), w AS (SELECT ride_id, is_start, source_partition, seq, event_time,
                (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(prior) - 60000000 AS BIGINT))) AS watermark FROM m)
SELECT *, coalesce(event_time <= watermark, false) AS is_late FROM w
