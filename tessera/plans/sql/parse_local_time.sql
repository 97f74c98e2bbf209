-- Distinct start texts of well-formed stay lines and their epoch second at UTC+08:00.
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS fs FROM stay_lines),
s AS (SELECT DISTINCT fs[3] AS start_text FROM f WHERE len(fs) >= 4)
SELECT start_text,
  CASE WHEN regexp_matches(start_text, '^\d{4}-\d{2}-\d{2}[ \t\n\x0B\f\r]+\d{2}:\d{2}(:\d{2}(\.\d+)?)?$')
       THEN CAST(epoch(try_strptime(
              regexp_extract(start_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
              regexp_extract(start_text, '(\d{2}:\d{2})(:\d{2})?(\.\d+)?$', 1) ||
              coalesce(nullif(regexp_extract(start_text, '(\d{2}:\d{2})(:\d{2})?(\.\d+)?$', 2), ''), ':00'),
              '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END AS start_s
FROM s
