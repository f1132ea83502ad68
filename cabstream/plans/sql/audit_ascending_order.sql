-- Watermark: greatest earlier event time in the partition minus 1 ms.
WITH m AS (
  SELECT seq, source_partition, event_time,
         max(event_time) OVER (PARTITION BY source_partition ORDER BY seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM clock_events
), w AS (SELECT seq, source_partition, event_time, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(prior) - 1000 AS BIGINT))) AS watermark FROM m)
SELECT *, coalesce(event_time <= watermark, false) AS is_late FROM w
