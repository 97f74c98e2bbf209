-- Visible cells: the newest unmasked Put per column, greater bytes winning a version tie.
WITH cols AS (
  SELECT row_key, family, qualifier,
         max(version) FILTER (WHERE op = 'DeleteColumn') AS dc
  FROM cells WHERE op IN ('Put', 'DeleteColumn') GROUP BY 1, 2, 3),
fams AS (SELECT row_key, family, max(version) AS df FROM cells WHERE op = 'DeleteFamily' GROUP BY 1, 2),
puts AS (
  SELECT p.row_key, p.family, p.qualifier, p.version, p.value
  FROM cells p
  JOIN cols c ON p.row_key = c.row_key AND p.family = c.family AND p.qualifier IS NOT DISTINCT FROM c.qualifier
  LEFT JOIN fams f ON p.row_key = f.row_key AND p.family = f.family
  WHERE p.op = 'Put' AND (c.dc IS NULL OR p.version > c.dc) AND (f.df IS NULL OR p.version > f.df)),
vis AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM puts) WHERE rn = 1)
SELECT * FROM vis
