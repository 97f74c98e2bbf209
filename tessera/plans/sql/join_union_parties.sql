-- Nations with each customer and supplier of the nation.
WITH p AS (
  SELECT c_custkey AS party_key, c_name AS party_name, c_nationkey AS nk, 'customer' AS kind FROM customer
  UNION ALL
  SELECT s_suppkey, s_name, s_nationkey, 'supplier' FROM supplier)
SELECT n.n_nationkey, n.n_name, p.kind, p.party_key, p.party_name
FROM p JOIN nation n ON p.nk = n.n_nationkey
