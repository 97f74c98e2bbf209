-- Distinct values per key, sorted.
SELECT key, list_sort(list(DISTINCT value)) AS "values" FROM kv_pairs GROUP BY key
