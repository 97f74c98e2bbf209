-- The two most frequent tokens when lines split at runs of white space.
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS toks
  FROM socket_lines),
c AS (SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word)
SELECT CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM c) WHERE rank <= 2
