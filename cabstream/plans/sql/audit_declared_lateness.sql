-- Watermark: greatest declared watermark of earlier marker rows in the partition.
WITH m AS (
  SELECT seq, source_partition, event_time,
         max(CASE WHEN has_watermark THEN watermark_time END) OVER (PARTITION BY source_partition ORDER BY seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM clock_events
), w AS (SELECT seq, source_partition, event_time, prior AS watermark FROM m)
SELECT *, coalesce(event_time <= watermark, false) AS is_late FROM w
