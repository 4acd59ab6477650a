WITH q AS (
  SELECT symbol, day, sum(v) AS v FROM (
    SELECT DISTINCT file, line_no, f[2] AS symbol, CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS day, CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS v FROM (SELECT file, line_no, string_split(line, ',') AS f FROM quote_lines))
  WHERE symbol <> '' AND day IS NOT NULL AND v IS NOT NULL GROUP BY ALL),
d AS (
  SELECT symbol, day, sum(v) AS v FROM (
    SELECT DISTINCT file, line_no, f[6] AS symbol, CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[1] AS DATE) END AS day, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS v FROM (SELECT file, line_no, string_split(line, ',') AS f FROM stock_detail_lines))
  WHERE symbol <> '' AND day IS NOT NULL AND v IS NOT NULL GROUP BY ALL)
SELECT symbol, day AS trade_day, CAST(q.v AS BIGINT) AS quote_volume, CAST(d.v AS BIGINT) AS detail_volume,
       CAST(q.v - d.v AS BIGINT) AS difference
FROM q FULL JOIN d USING (symbol, day)
