WITH l AS (
  SELECT file, line_no, f[1] AS key, f[2] AS designation,
         row_number() OVER (PARTITION BY f[1] ORDER BY file DESC, line_no DESC) AS rn
  FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM designation_lines) WHERE len(f) >= 2)
SELECT key, designation, file, line_no FROM l WHERE rn = 1
