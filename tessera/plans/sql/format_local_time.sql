-- Distinct parsed start instants rendered as local ISO text at UTC+08:00.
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
  FROM t WHERE nf >= 4 AND start_s IS NOT NULL AND minutes IS NOT NULL AND minutes >= 0)
SELECT DISTINCT start_s, strftime(make_timestamp((start_s + 28800) * 1000000), '%Y-%m-%dT%H:%M') || CASE WHEN (start_s + 28800) % 60 <> 0 THEN ':' || lpad(CAST((start_s + 28800) % 60 AS VARCHAR), 2, '0') ELSE '' END AS text FROM s
