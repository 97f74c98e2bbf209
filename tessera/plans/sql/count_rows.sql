-- Number of raw stay lines.
SELECT count(*) AS n FROM stay_lines
