WITH s AS (
  SELECT DISTINCT file, line_no, f[1] AS key, f[2] AS salary, CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS effective_day
  FROM (SELECT file, line_no, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM salary_lines) WHERE len(f) >= 2),
o AS (SELECT *, row_number() OVER (PARTITION BY key, salary ORDER BY file, line_no) AS i,
             last(salary) OVER (PARTITION BY key ORDER BY file, line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS present FROM s)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY file, line_no) AS INT) AS seq, salary,
       effective_day, salary = present AS is_current, file, line_no
FROM o WHERE i = 1
