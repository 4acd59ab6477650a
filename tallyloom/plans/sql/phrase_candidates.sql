WITH w AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM (SELECT DISTINCT file, line_no, line FROM corpus_lines)),
p AS (SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS n
      FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w) GROUP BY ALL),
s AS (SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY first_word) AS nf,
             sum(n) OVER (PARTITION BY second_word) AS ns FROM p)
SELECT first_word, second_word, n, CAST(n AS DOUBLE) * CAST(total AS DOUBLE) / CAST(nf AS DOUBLE) / CAST(ns AS DOUBLE) AS lift FROM s WHERE n >= 5
