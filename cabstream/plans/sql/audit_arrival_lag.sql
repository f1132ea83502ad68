-- Watermark: arrival time minus five seconds.
SELECT seq, arrival_time, event_time, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(arrival_time) - 5000000 AS BIGINT))) AS watermark,
       event_time <= (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(epoch_us(arrival_time) - 5000000 AS BIGINT))) AS is_late
FROM clock_events
