WITH t AS (SELECT file, line_no, regexp_extract(file, '([^/]+)/[^/]*$', 1) AS collection, unnest(regexp_extract_all(line, '[^ ' || chr(9) || chr(10) || chr(13) || chr(12) || ']+')) AS word FROM corpus_lines)
SELECT collection, word, count(*) AS n FROM t GROUP BY collection, word
