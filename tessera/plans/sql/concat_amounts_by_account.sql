-- Each account's non-null amounts in event order joined by underscores.
WITH d AS (
  SELECT txn_id, account_id, ts_ms, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id
             ORDER BY received_at, amount NULLS LAST, ts_ms, account_id) AS rn
    FROM txns) WHERE rn = 1)
SELECT account_id,
       coalesce(string_agg(CAST(amount AS VARCHAR), '_' ORDER BY ts_ms, txn_id), '') AS amounts
FROM d GROUP BY 1
