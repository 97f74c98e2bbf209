-- Payments per account; equal messages of a partition are one payment.
WITH p AS (
  SELECT DISTINCT partition, "timestamp", key, value FROM log_messages
  WHERE topic = 'payments' AND value IS NOT NULL AND json_valid(value)),
f AS (
  SELECT json_extract(value, '$.account_id') AS a, json_extract(value, '$.amount') AS m, json_extract(value, '$.ts') AS t FROM p
  WHERE json_type(value) = 'OBJECT'),
n AS (
  SELECT CAST(a AS BIGINT) AS account_id, CAST(m AS BIGINT) AS amount, CAST(t AS BIGINT) AS ts FROM f
  WHERE json_type(a) IN ('BIGINT', 'UBIGINT') AND json_type(m) IN ('BIGINT', 'UBIGINT') AND json_type(t) IN ('BIGINT', 'UBIGINT'))
SELECT account_id, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total, max(ts) AS last_ts FROM n GROUP BY 1
