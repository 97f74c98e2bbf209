-- Large amounts whose latest earlier small-or-large transaction of the account is small and under a minute older.
WITH d AS (
  SELECT txn_id, account_id, ts_ms, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id
             ORDER BY received_at, amount NULLS LAST, ts_ms, account_id) AS rn
    FROM txns) WHERE rn = 1)
, r AS (SELECT * FROM d WHERE amount < 2 OR amount > 5),
l AS (SELECT *, lag(amount) OVER w AS pa, lag(ts_ms) OVER w AS pt FROM r
      WINDOW w AS (PARTITION BY account_id ORDER BY ts_ms, txn_id))
SELECT account_id, txn_id, ts_ms, amount, 'amount: ' || CAST(amount AS VARCHAR) AS detail
FROM l WHERE amount > 5 AND pa < 2 AND ts_ms - pt < 60000
