WITH m AS (SELECT key, state FROM (SELECT f[1] AS key, f[3] AS state, row_number() OVER (PARTITION BY f[1] ORDER BY file DESC, line_no DESC) AS rn
      FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM store_master_lines) WHERE len(f) >= 3) WHERE rn = 1)
SELECT p.file, p.line_no, p.line, p.store_id, m.state FROM (SELECT file, line_no, line, coalesce(f[1], '') AS store_id FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM pos_lines)) p LEFT JOIN m ON m.key = p.store_id
