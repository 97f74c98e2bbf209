-- Values of the base table and of valid upserts, each until the next valid change of its key.
WITH v AS (
  SELECT DISTINCT ON (seq) pk, seq, upper(trim(op)) AS op, col FROM keyed_changes
  WHERE pk IS NOT NULL AND upper(trim(op)) IN ('UPSERT', 'DELETE')),
a AS (SELECT pk, seq, op, col FROM v UNION ALL SELECT pk, NULL, 'UPSERT', col FROM keyed_base),
n AS (SELECT *, lead(seq) OVER (PARTITION BY pk ORDER BY seq NULLS FIRST) AS to_seq FROM a)
SELECT pk, col, seq AS from_seq, to_seq FROM n WHERE op = 'UPSERT'
