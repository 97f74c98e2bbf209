-- The keyed table after the whole batch: the last valid change per key decides.
WITH v AS (
  SELECT DISTINCT seq, upper(trim(op)) AS op, pk, col FROM keyed_changes
  WHERE pk IS NOT NULL AND upper(trim(op)) IN ('UPSERT', 'DELETE'))
, last AS (SELECT pk, op, col FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY seq DESC) AS rn FROM v) WHERE rn = 1)
SELECT b.pk, b.col FROM keyed_base b WHERE b.pk NOT IN (SELECT pk FROM last)
UNION ALL
SELECT pk, col FROM last WHERE op = 'UPSERT'
