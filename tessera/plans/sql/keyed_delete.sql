-- Base rows no valid delete names.
WITH v AS (
  SELECT DISTINCT seq, upper(trim(op)) AS op, pk, col FROM keyed_changes
  WHERE pk IS NOT NULL AND upper(trim(op)) IN ('UPSERT', 'DELETE'))
SELECT pk, col FROM keyed_base WHERE pk NOT IN (SELECT pk FROM v WHERE op = 'DELETE')
