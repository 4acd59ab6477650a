SELECT 'salary_lines' AS source, file, line_no, line, CAST(len(f) AS INTEGER) AS n_fields FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM salary_lines) WHERE len(f) < 2
UNION ALL
SELECT 'designation_lines' AS source, file, line_no, line, CAST(len(f) AS INTEGER) AS n_fields FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM designation_lines) WHERE len(f) < 2
UNION ALL
SELECT 'store_master_lines' AS source, file, line_no, line, CAST(len(f) AS INTEGER) AS n_fields FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM store_master_lines) WHERE len(f) < 3
UNION ALL
SELECT 'salary_lines' AS source, NULL AS file, NULL AS line_no, NULL AS line, 0 AS n_fields FROM (SELECT count(*) AS n FROM salary_lines) WHERE n = 0
UNION ALL
SELECT 'designation_lines' AS source, NULL AS file, NULL AS line_no, NULL AS line, 0 AS n_fields FROM (SELECT count(*) AS n FROM designation_lines) WHERE n = 0
UNION ALL
SELECT 'store_master_lines' AS source, NULL AS file, NULL AS line_no, NULL AS line, 0 AS n_fields FROM (SELECT count(*) AS n FROM store_master_lines) WHERE n = 0
