-- Every token of every line under the three tokenizers, with its position.
WITH t AS (
  SELECT received_at, line,
    regexp_extract_all(line, '[^ \t\n\r\f]+') AS tok,
    CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
         ELSE string_split(rtrim(line, ' '), ' ') END AS spc,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
         ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS ws
  FROM socket_lines)
SELECT 'tokens' AS mode, received_at, line, CAST(generate_subscripts(tok, 1) AS INTEGER) AS pos, unnest(tok) AS token FROM t
UNION ALL
SELECT 'space', received_at, line, CAST(generate_subscripts(spc, 1) AS INTEGER), unnest(spc) FROM t
UNION ALL
SELECT 'whitespace', received_at, line, CAST(generate_subscripts(ws, 1) AS INTEGER), unnest(ws) FROM t
