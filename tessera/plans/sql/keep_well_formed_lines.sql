-- Stay lines with at least four comma-separated fields after trailing commas go.
SELECT file_name, line_no, line
FROM stay_lines
WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 4
