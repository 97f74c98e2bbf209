-- Rows of the key-value table.
SELECT count(*) AS n FROM kv_pairs
