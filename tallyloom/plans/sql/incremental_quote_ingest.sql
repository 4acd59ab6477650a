WITH q AS (
  SELECT file, line_no, line, loaded_at, f[1] AS venue, f[2] AS symbol,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS trade_day,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS volume, len(f) AS nf
  FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM quote_lines)),
v AS (SELECT * FROM q WHERE nf >= 8 AND volume IS NOT NULL)
SELECT file, line_no, any_value(venue) AS venue, any_value(symbol) AS symbol, any_value(trade_day) AS trade_day,
       any_value(volume) AS volume, any_value(loaded_at) AS loaded_at FROM v GROUP BY file, line_no
