-- Customers and suppliers in one table.
SELECT c_custkey AS party_key, c_name AS name, c_nationkey AS nationkey FROM customer
UNION ALL
SELECT s_suppkey, s_name, s_nationkey FROM supplier
