-- Change rows with a null key or an unknown operation.
SELECT seq, op, pk, CASE WHEN pk IS NULL THEN 'null_pk' ELSE 'bad_op' END AS reason
FROM keyed_changes
WHERE pk IS NULL OR upper(trim(op)) NOT IN ('UPSERT', 'DELETE') OR op IS NULL
