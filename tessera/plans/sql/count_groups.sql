-- Distinct keys, null counting as one.
SELECT count(*) AS n FROM (SELECT DISTINCT key FROM kv_pairs)
