-- Lines containing 'kato', case-sensitive.
SELECT received_at, line FROM socket_lines WHERE strpos(line, 'kato') > 0
