-- Occurrences of every maximal run of characters other than space, tab, LF, CR, FF.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM socket_lines)
GROUP BY word
