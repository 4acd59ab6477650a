WITH q AS (
  SELECT file, line_no, f[2] AS symbol, len(f) AS nf, CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS day, CASE WHEN regexp_full_match(f[9], '[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(f[9] AS DECIMAL(12,2)) END AS price
  FROM (SELECT file, line_no, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM (SELECT file, line_no, regexp_replace(line, '\r$', '') AS line FROM quote_lines))),
d AS (SELECT symbol, day, last(price ORDER BY file, line_no) AS price FROM q
      WHERE nf = 9 AND day IS NOT NULL AND price > 0 GROUP BY symbol, day),
s AS (SELECT *, row_number() OVER w AS i, lead(price) OVER w AS next,
             sum(price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS recent
      FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day)),
h AS (SELECT *, i >= 20 AND next IS NOT NULL AND price * 20 > recent AS held FROM s)
SELECT symbol, count(*) AS n_days, count(*) FILTER (held) AS n_held,
       coalesce(exp(sum(ln(CAST(next AS DOUBLE) / CAST(price AS DOUBLE))) FILTER (held)), 1) AS rule_growth,
       CAST(arg_max(price, i) AS DOUBLE) / CAST(max(price) FILTER (i = 20) AS DOUBLE) AS hold_growth
FROM h GROUP BY symbol HAVING count(*) >= 21
