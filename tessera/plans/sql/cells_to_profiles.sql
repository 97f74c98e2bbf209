-- Visible cells as flat rows; counters are eight bytes, the least significant first.
WITH cols AS (
  SELECT row_key, family, qualifier,
         max(version) FILTER (WHERE op = 'DeleteColumn') AS dc
  FROM cells WHERE op IN ('Put', 'DeleteColumn') GROUP BY 1, 2, 3),
fams AS (SELECT row_key, family, max(version) AS df FROM cells WHERE op = 'DeleteFamily' GROUP BY 1, 2),
puts AS (
  SELECT p.row_key, p.family, p.qualifier, p.version, p.value
  FROM cells p
  JOIN cols c ON p.row_key = c.row_key AND p.family = c.family AND p.qualifier IS NOT DISTINCT FROM c.qualifier
  LEFT JOIN fams f ON p.row_key = f.row_key AND p.family = f.family
  WHERE p.op = 'Put' AND (c.dc IS NULL OR p.version > c.dc) AND (f.df IS NULL OR p.version > f.df)),
vis AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM puts) WHERE rn = 1),
k AS (
  SELECT *, CASE WHEN octet_length(value) = 8 THEN list_reverse(string_split_regex(trim(regexp_replace(hex(value), '(..)', '\1 ', 'g')), ' ')) END AS b
  FROM vis
  WHERE (family = 'info' AND qualifier IN ('name', 'email_hash', 'tier', 'city'))
     OR (family = 'stats' AND qualifier IN ('visits', 'minutes', 'last_seen'))),
n AS (
  SELECT *, CAST('0x' || array_to_string(b, '') AS UBIGINT) AS u FROM k),
i AS (
  SELECT *, CASE WHEN u >= 9223372036854775808 THEN CAST(CAST(u AS HUGEINT) - 18446744073709551616 AS BIGINT) ELSE CAST(u AS BIGINT) END AS number,
         CASE WHEN family = 'info' THEN try(decode(value)) END AS words FROM n)
SELECT row_key,
       max(words) FILTER (WHERE qualifier = 'name') AS name, max(words) FILTER (WHERE qualifier = 'email_hash') AS email_hash,
       max(words) FILTER (WHERE qualifier = 'tier') AS tier, max(words) FILTER (WHERE qualifier = 'city') AS city,
       max(number) FILTER (WHERE qualifier = 'visits') AS visits, max(number) FILTER (WHERE qualifier = 'minutes') AS minutes,
       max(number) FILTER (WHERE qualifier = 'last_seen') AS last_seen, max(version) AS updated_ms
FROM i GROUP BY row_key
