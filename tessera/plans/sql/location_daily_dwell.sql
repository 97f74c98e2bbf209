-- Islands per location and local start day: count, distinct users, minutes.
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS fs FROM stay_lines),
p AS (
  SELECT len(fs) AS nf, fs[1] AS "user", fs[2] AS location, fs[3] AS st, fs[4] AS mt FROM f),
t AS (
  SELECT "user", location, nf,
    CASE WHEN regexp_matches(st, '^\d{4}-\d{2}-\d{2}[ \t\n\x0B\f\r]+\d{2}:\d{2}(:\d{2}(\.\d+)?)?$')
         THEN CAST(epoch(try_strptime(
                regexp_extract(st, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                regexp_extract(st, '(\d{2}:\d{2})(:\d{2})?(\.\d+)?$', 1) ||
                coalesce(nullif(regexp_extract(st, '(\d{2}:\d{2})(:\d{2})?(\.\d+)?$', 2), ''), ':00'),
                '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END AS start_s,
    CASE WHEN regexp_matches(mt, '^[+-]?\d+$') THEN try_cast(mt AS INTEGER) END AS minutes
  FROM p),
s AS (
  SELECT "user", location, start_s, CAST(minutes AS BIGINT) AS minutes,
         start_s + 60 * CAST(minutes AS BIGINT) AS end_s
  FROM t WHERE nf >= 4 AND start_s IS NOT NULL AND minutes IS NOT NULL AND minutes >= 0),
g AS (
  SELECT *, CASE WHEN start_s <= max(end_s) OVER (
              PARTITION BY "user", location ORDER BY start_s
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM s),
h AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user", location ORDER BY start_s, opens DESC
                             ROWS UNBOUNDED PRECEDING) AS island
  FROM g),
m AS (
  SELECT "user", location, min(start_s) AS start_s, CAST(sum(minutes) AS BIGINT) AS minutes,
         max(end_s) AS end_s
  FROM h GROUP BY "user", location, island)
SELECT location, CAST(make_timestamp((start_s + 28800) * 1000000) AS DATE) AS day, count(*) AS visits, count(DISTINCT "user") AS users, CAST(sum(minutes) AS BIGINT) AS minutes FROM m GROUP BY 1, 2
