WITH p AS (
  SELECT f[1] AS store_id, f[2] AS item_id, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS qty_sold, len(f) AS nf FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM pos_lines)),
v AS (SELECT * FROM p WHERE nf >= 3 AND qty_sold IS NOT NULL)
SELECT item_id, list_sort(list(qty_sold)) AS quantities FROM v GROUP BY item_id
