-- Null-skipping mean salary, NaN when there is none.
WITH p AS (
  SELECT line,
    CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN line ->> '$.name' END AS name,
    CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(line ->> '$.age' AS BIGINT) END AS age,
    CASE WHEN json_type(line, '$.salary') IN ('BIGINT', 'UBIGINT') THEN CAST(line ->> '$.salary' AS BIGINT) END AS salary,
    CASE WHEN json_type(line, '$.dept') = 'VARCHAR' THEN line ->> '$.dept' END AS dept
  FROM person_json
  WHERE NOT regexp_matches(line, '^[ \t\n\x0B\f\r]*$') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT CASE WHEN count(salary) > 0 THEN sum(salary) / count(salary) ELSE 'NaN'::DOUBLE END AS average FROM p
