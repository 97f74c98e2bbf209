-- Word counts per second of arrival, splitting at single spaces with trailing empties dropped.
WITH t AS (
  SELECT date_trunc('second', received_at) AS batch_start,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM socket_lines)
SELECT batch_start, word, count(*) AS n
FROM (SELECT batch_start, unnest(toks) AS word FROM t)
GROUP BY batch_start, word
