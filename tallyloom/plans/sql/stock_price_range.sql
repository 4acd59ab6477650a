WITH q AS (
  SELECT file, line_no, line, loaded_at, f[1] AS venue, f[2] AS symbol,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS trade_day,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS volume, len(f) AS nf, f AS fields
  FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM quote_lines)),
v AS (SELECT * FROM q WHERE nf >= 8 AND volume IS NOT NULL)
SELECT symbol, count(*) AS n_quotes, max(CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(fields[5] AS DECIMAL(12,2)) END) AS max_high, min(CASE WHEN regexp_full_match(fields[6], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(fields[6] AS DECIMAL(12,2)) END) AS min_low,
       CAST(avg(CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(fields[7] AS DECIMAL(12,2)) END) AS DECIMAL(16,6)) AS avg_close
FROM v GROUP BY symbol
