-- Sum of line lengths in code points.
SELECT CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS total FROM socket_lines
