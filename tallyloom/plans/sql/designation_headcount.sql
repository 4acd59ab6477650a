WITH e AS (SELECT file, line_no, line, coalesce(f[1], '') AS emp_id FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM employee_lines)),
s AS (SELECT key, salary FROM (SELECT f[1] AS key, f[2] AS salary, row_number() OVER (PARTITION BY f[1] ORDER BY file DESC, line_no DESC) AS rn
      FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM salary_lines) WHERE len(f) >= 2) WHERE rn = 1),
d AS (SELECT key, designation FROM (SELECT f[1] AS key, f[2] AS designation, row_number() OVER (PARTITION BY f[1] ORDER BY file DESC, line_no DESC) AS rn
      FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM designation_lines) WHERE len(f) >= 2) WHERE rn = 1),
j AS (SELECT e.file, e.line_no, e.line, e.emp_id, s.salary, d.designation FROM e LEFT JOIN s ON s.key = e.emp_id LEFT JOIN d ON d.key = e.emp_id)
SELECT designation, count(*) AS n_employees FROM j GROUP BY designation
