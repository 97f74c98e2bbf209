-- Requests and their times per hour; messages sent again count once.
WITH d AS (
  SELECT DISTINCT partition, "timestamp", key, value FROM log_messages WHERE topic = 'app-logs'),
r AS (
  SELECT date_trunc('hour', "timestamp") AS hour,
         regexp_extract(value, '^\S+ (\S+) \S+ handled request in (\d{1,18}) ms$', ['level', 'ms']) AS x,
         coalesce(regexp_full_match(value, '\S+ \S+ \S+ handled request in \d{1,18} ms'), false) AS request
  FROM d),
n AS (SELECT hour, request, request AND x.level = 'ERROR' AS error, CASE WHEN request THEN TRY_CAST(x.ms AS BIGINT) END AS ms FROM r)
SELECT hour, count(*) FILTER (WHERE request) AS requests, count(*) FILTER (WHERE error) AS errors,
       count(*) FILTER (WHERE NOT request) AS other,
       quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.99) AS p99_ms
FROM n GROUP BY hour
