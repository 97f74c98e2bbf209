-- Occurrences of every token when lines split at single spaces, trailing empties dropped.
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM socket_lines)
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
