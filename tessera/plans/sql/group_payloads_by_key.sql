-- Row count and sorted non-null payloads per key.
SELECT key, count(*) AS n, coalesce(list_sort(list(payload) FILTER (WHERE payload IS NOT NULL)), []) AS payloads
FROM kv_pairs GROUP BY key
