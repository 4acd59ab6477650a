WITH l AS (SELECT DISTINCT file, line_no, line FROM corpus_lines),
t AS (SELECT file, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM l),
e AS (SELECT word, file, count(*) AS n, list(DISTINCT line_no ORDER BY line_no) AS lines FROM t GROUP BY ALL)
SELECT word, file, n, lines,
       n * ln((SELECT count(DISTINCT file) FROM corpus_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM e
