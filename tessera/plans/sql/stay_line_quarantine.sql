-- Stay lines that typed parsing leaves out, with the first failing check.
WITH f AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS fs
  FROM stay_lines),
p AS (
  SELECT file_name, line_no, line, len(fs) AS nf, fs[3] AS st, fs[4] AS mt
  FROM f),
t AS (
  SELECT *,
    CASE WHEN regexp_matches(st, '^\d{4}-\d{2}-\d{2}[ \t\n\x0B\f\r]+\d{2}:\d{2}(:\d{2}(\.\d+)?)?$')
         THEN try_strptime(
                regexp_extract(st, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                regexp_extract(st, '(\d{2}:\d{2})(:\d{2})?(\.\d+)?$', 1) ||
                coalesce(nullif(regexp_extract(st, '(\d{2}:\d{2})(:\d{2})?(\.\d+)?$', 2), ''), ':00'),
                '%Y-%m-%d %H:%M:%S') END AS start_ts,
    CASE WHEN regexp_matches(mt, '^[+-]?\d+$') THEN try_cast(mt AS INTEGER) END AS minutes
  FROM p)
SELECT file_name, line_no, line,
       CASE WHEN nf < 4 THEN 'too_few_fields'
            WHEN start_ts IS NULL THEN 'bad_start'
            ELSE 'bad_minutes' END AS reason
FROM t
WHERE nf < 4 OR start_ts IS NULL OR minutes IS NULL OR minutes < 0
