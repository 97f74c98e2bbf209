-- Distinct Puts not masked by a DeleteFamily of the same row and family at or above their version.
WITH fams AS (SELECT row_key, family, max(version) AS df FROM cells WHERE op = 'DeleteFamily' GROUP BY 1, 2)
SELECT DISTINCT p.row_key, p.family, p.qualifier, p.version, p.value
FROM cells p LEFT JOIN fams f ON p.row_key = f.row_key AND p.family = f.family
WHERE p.op = 'Put' AND (f.df IS NULL OR p.version > f.df)
