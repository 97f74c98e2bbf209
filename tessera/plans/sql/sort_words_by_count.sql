-- Every token with its count and position by count descending, then token.
WITH c AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM socket_lines)
  GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS pos FROM c
