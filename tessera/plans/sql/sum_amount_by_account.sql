-- Amount total and row count per account.
SELECT account_id, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n FROM txns GROUP BY 1
