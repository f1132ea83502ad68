-- Clock events minus rows late by one second, numbered by (event_time, seq).
WITH m AS (
  SELECT seq, event_time,
         max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM clock_events
), k AS (
  SELECT * FROM m WHERE prior IS NULL OR epoch_us(event_time) > epoch_us(prior) - 1000000
)
SELECT seq, event_time, row_number() OVER (ORDER BY event_time, seq) AS pos FROM k
