-- Each distinct stay with its day, copies and first file.
WITH f AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS fs
  FROM stay_lines),
p AS (
  SELECT file_name, line_no, line, len(fs) AS nf,
         fs[1] AS "user", fs[2] AS location, fs[3] AS st, fs[4] AS mt
  FROM f),
t AS (
  SELECT *,
    CASE WHEN regexp_matches(st, '^\d{4}-\d{2}-\d{2}[ \t\n\x0B\f\r]+\d{2}:\d{2}(:\d{2}(\.\d+)?)?$')
         THEN CAST(epoch(try_strptime(
                regexp_extract(st, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                regexp_extract(st, '(\d{2}:\d{2})(:\d{2})?(\.\d+)?$', 1) ||
                coalesce(nullif(regexp_extract(st, '(\d{2}:\d{2})(:\d{2})?(\.\d+)?$', 2), ''), ':00'),
                '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END AS start_s,
    CASE WHEN regexp_matches(mt, '^[+-]?\d+$') THEN try_cast(mt AS INTEGER) END AS minutes
  FROM p)
SELECT "user", location, start_s, CAST(minutes AS BIGINT) AS minutes,
       DATE '1970-01-01' + CAST((start_s + 28800) // 86400 AS INTEGER) AS day,
       count(*) AS copies, min(file_name) AS first_file
FROM t WHERE nf >= 4 AND start_s IS NOT NULL AND minutes IS NOT NULL AND minutes >= 0
GROUP BY ALL
