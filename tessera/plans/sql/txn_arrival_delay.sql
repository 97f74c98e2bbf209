-- Deliveries per UTC event day, banded by arrival delay.
WITH d AS (
  SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, epoch_us(received_at) // 1000 - ts_ms AS dl FROM txns)
SELECT day, count(*) AS deliveries,
       count(*) FILTER (WHERE dl < 60000) AS under_minute,
       count(*) FILTER (WHERE dl >= 60000 AND dl < 3600000) AS under_hour,
       count(*) FILTER (WHERE dl >= 3600000 AND dl < 86400000) AS under_day,
       count(*) FILTER (WHERE dl >= 86400000) AS over_day,
       max(dl) AS max_delay_ms
FROM d GROUP BY day
