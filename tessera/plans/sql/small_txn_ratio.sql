-- Rows with an amount below 2, all rows, and their ratio.
SELECT count(*) FILTER (WHERE amount < 2) AS hits, count(*) AS n,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE amount < 2)) / count(*) END AS ratio
FROM txns
