-- Pairs with key below 10 as text lines.
SELECT key, value, 'Key: ' || CAST(key AS VARCHAR) || ', Value :' || value AS line
FROM kv_pairs WHERE key < 10
