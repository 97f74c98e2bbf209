-- Non-blank lines that are not one valid JSON object.
SELECT line FROM person_json
WHERE NOT regexp_matches(line, '^[ \t\n\x0B\f\r]*$')
  AND NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
