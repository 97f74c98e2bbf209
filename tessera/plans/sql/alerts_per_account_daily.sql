-- Fraud alerts summarised per account and UTC day.
WITH d AS (
  SELECT txn_id, account_id, ts_ms, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id
             ORDER BY received_at, amount NULLS LAST, ts_ms, account_id) AS rn
    FROM txns) WHERE rn = 1)
, r AS (SELECT * FROM d WHERE amount < 2 OR amount > 5),
l AS (SELECT *, lag(amount) OVER w AS pa, lag(ts_ms) OVER w AS pt FROM r
      WINDOW w AS (PARTITION BY account_id ORDER BY ts_ms, txn_id)),
a AS (SELECT * FROM l WHERE amount > 5 AND pa < 2 AND ts_ms - pt < 60000)
SELECT account_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS alerts,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, CAST(sum(amount) AS BIGINT) AS total_amount
FROM a GROUP BY 1, 2
