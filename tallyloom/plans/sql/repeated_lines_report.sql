SELECT 'quote_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM quote_lines
UNION ALL
SELECT 'stock_detail_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM stock_detail_lines
UNION ALL
SELECT 'speed_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM speed_lines
UNION ALL
SELECT 'call_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM call_lines
UNION ALL
SELECT 'employee_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM employee_lines
UNION ALL
SELECT 'salary_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM salary_lines
UNION ALL
SELECT 'designation_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM designation_lines
UNION ALL
SELECT 'store_master_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM store_master_lines
UNION ALL
SELECT 'pos_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM pos_lines
UNION ALL
SELECT 'corpus_lines' AS source, count(*) AS n_rows, count(DISTINCT (file, line_no)) AS n_positions, count(*) - count(DISTINCT (file, line_no)) AS n_repeated FROM corpus_lines
