WITH p AS (
  SELECT file, line_no, line, loaded_at, f[1] AS store_id, f[2] AS item_id, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS qty_sold,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(f[4] AS DECIMAL(12,2)) END AS unit_price, CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS sold_at, len(f) AS nf
  FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM pos_lines)),
v AS (SELECT * FROM p WHERE nf >= 4 AND qty_sold IS NOT NULL AND unit_price IS NOT NULL)
SELECT file, line_no, any_value(store_id) AS store_id, any_value(item_id) AS item_id, any_value(qty_sold) AS qty_sold,
       any_value(unit_price) AS unit_price, any_value(sold_at) AS sold_at, any_value(loaded_at) AS loaded_at FROM v GROUP BY file, line_no
