WITH t AS (SELECT file, line_no, unnest(regexp_extract_all(line, '[^ ' || chr(9) || chr(10) || chr(13) || chr(12) || ']+')) AS word FROM corpus_lines)
SELECT word, count(*) AS n FROM t GROUP BY word
