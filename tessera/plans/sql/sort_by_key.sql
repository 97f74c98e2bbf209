-- Every row of the key-value table.
SELECT key, value, payload FROM kv_pairs
