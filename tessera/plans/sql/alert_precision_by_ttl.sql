-- Alerts under each time limit, and those whose last settled report says fraud.
WITH d AS (
  SELECT txn_id, account_id, ts_ms, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id
             ORDER BY received_at, amount NULLS LAST, ts_ms, account_id) AS rn
    FROM txns) WHERE rn = 1)
, r AS (SELECT * FROM d WHERE amount < 2 OR amount > 5),
l AS (SELECT *, lag(amount) OVER w AS pa, lag(ts_ms) OVER w AS pt FROM r
      WINDOW w AS (PARTITION BY account_id ORDER BY ts_ms, txn_id)),
v AS (SELECT txn_id, arg_max(outcome, report_id) AS outcome FROM fraud_reports WHERE outcome IS NOT NULL GROUP BY 1),
t AS (SELECT unnest([10000, 30000, 60000, 120000, 300000]) AS ttl_ms),
a AS (SELECT t.ttl_ms, l.txn_id FROM t, l WHERE amount > 5 AND pa < 2 AND ts_ms - pt < t.ttl_ms)
SELECT CAST(t.ttl_ms AS BIGINT) AS ttl_ms, count(a.txn_id) AS alerts,
       count(*) FILTER (WHERE v.outcome = 'fraud') AS confirmed,
       CASE WHEN count(a.txn_id) > 0 THEN count(*) FILTER (WHERE v.outcome = 'fraud') / count(a.txn_id) END AS precision
FROM t LEFT JOIN a ON a.ttl_ms = t.ttl_ms LEFT JOIN v ON v.txn_id = a.txn_id GROUP BY t.ttl_ms
