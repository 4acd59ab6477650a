SELECT 'salary_lines' AS source, key, count(*) AS n_lines, count(DISTINCT value) AS n_values, arg_max(value, file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS winning_value
FROM (SELECT DISTINCT file, line_no, f[1] AS key, f[2] AS value FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM salary_lines) WHERE len(f) >= 2) GROUP BY key HAVING count(*) >= 2
UNION ALL
SELECT 'designation_lines' AS source, key, count(*) AS n_lines, count(DISTINCT value) AS n_values, arg_max(value, file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS winning_value
FROM (SELECT DISTINCT file, line_no, f[1] AS key, f[2] AS value FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM designation_lines) WHERE len(f) >= 2) GROUP BY key HAVING count(*) >= 2
UNION ALL
SELECT 'store_master_lines' AS source, key, count(*) AS n_lines, count(DISTINCT value) AS n_values, arg_max(value, file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS winning_value
FROM (SELECT DISTINCT file, line_no, f[1] AS key, f[3] AS value FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM store_master_lines) WHERE len(f) >= 3) GROUP BY key HAVING count(*) >= 2
