-- Each event's millisecond part (sign kept) as a timestamp after the epoch.
SELECT seq, event_time, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(((epoch_us(event_time) // 1000) % 1000) * 1000 AS BIGINT))) AS offset_time
FROM clock_events
