WITH e AS (
  SELECT f[1] AS emp_id, last(f[3] ORDER BY file, line_no) AS dept, last(joined ORDER BY file, line_no) AS joined
  FROM (SELECT *, CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[5] AS DATE) END AS joined FROM (SELECT file, line_no, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM employee_lines))
  WHERE len(f) = 5 AND joined IS NOT NULL GROUP BY f[1]),
s AS (
  SELECT file, line_no, f[1] AS emp_id, CASE WHEN regexp_full_match(f[2], '[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(f[2] AS DECIMAL(12,2)) END AS amount, CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS day
  FROM (SELECT file, line_no, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM salary_lines) WHERE len(f) = 3),
m AS (SELECT last_day(make_date(2016, i::INT, 1)) AS month FROM range(1, 13) r(i)),
p AS (
  SELECT dept, month, e.emp_id, last(amount ORDER BY day, file, line_no) AS amount
  FROM e JOIN m ON joined <= month
  LEFT JOIN (SELECT emp_id AS id, * FROM s WHERE amount IS NOT NULL AND day IS NOT NULL) ON id = e.emp_id AND day <= month
  GROUP BY ALL)
SELECT dept, month, count(*) AS n_employees, count(*) - count(amount) AS n_unpaid,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS payroll FROM p GROUP BY dept, month
