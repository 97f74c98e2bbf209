-- The three-step pattern matched within each account.
WITH d AS (
  SELECT txn_id, account_id, ts_ms, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id
             ORDER BY received_at, amount NULLS LAST, ts_ms, account_id) AS rn
    FROM txns) WHERE rn = 1)
, o AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts_ms, txn_id) AS rn FROM d),
x AS (SELECT *, lead(txn_id) OVER w AS m_txn, lead(amount) OVER w AS m_amount,
             min(CASE WHEN amount > 1 THEN rn END) OVER (PARTITION BY account_id ORDER BY rn
                 ROWS BETWEEN 2 FOLLOWING AND UNBOUNDED FOLLOWING) AS e_rn
      FROM o WINDOW w AS (PARTITION BY account_id ORDER BY rn))
SELECT x.account_id, x.txn_id AS start_txn, x.m_txn AS middle_txn, e.txn_id AS end_txn,
       x.ts_ms AS start_ts_ms, e.ts_ms AS end_ts_ms
FROM x JOIN o e ON e.account_id = x.account_id AND e.rn = x.e_rn
WHERE x.m_amount < 10 AND e.ts_ms - x.ts_ms < 10000
