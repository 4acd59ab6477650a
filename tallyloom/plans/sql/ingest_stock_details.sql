WITH d AS (
  SELECT file, line_no, line, loaded_at, f[6] AS stock_key, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS volume, len(f) AS nf
  FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM stock_detail_lines)),
v AS (SELECT * FROM d WHERE nf >= 6 AND volume IS NOT NULL)
SELECT file, line_no, stock_key, volume, loaded_at FROM v
