-- Every line with its length in code points.
SELECT received_at, line, CAST(length(line) AS INTEGER) AS n_chars FROM socket_lines
