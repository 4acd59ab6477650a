SELECT file, line_no, line, f[1] AS caller FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM call_lines) WHERE len(f) >= 5 AND f[5] = '1'
