WITH e AS (SELECT DISTINCT file, line_no, line, coalesce(f[1], '') AS emp_id FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM employee_lines))
SELECT emp_id, count(*) AS n_positions, count(DISTINCT line) AS n_lines FROM e GROUP BY emp_id HAVING count(*) >= 2
