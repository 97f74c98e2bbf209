-- Rows per key.
SELECT key, count(*) AS n FROM kv_pairs GROUP BY key
