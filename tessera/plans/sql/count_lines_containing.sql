-- Lines containing 'a' and lines containing 'b'.
SELECT 'a' AS needle, count(*) FILTER (WHERE strpos(line, 'a') > 0) AS n FROM socket_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE strpos(line, 'b') > 0) FROM socket_lines
