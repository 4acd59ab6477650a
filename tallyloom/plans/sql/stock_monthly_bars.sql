WITH q AS (
  SELECT file, line_no, f[2] AS symbol, CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS day,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(f[4] AS DECIMAL(12,2)) END AS o, CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(f[5] AS DECIMAL(12,2)) END AS h,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(f[6] AS DECIMAL(12,2)) END AS l, CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(f[7] AS DECIMAL(12,2)) END AS c, CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS v
  FROM (SELECT file, line_no, string_split(line, ',') AS f FROM quote_lines))
SELECT symbol, CAST(date_trunc('month', day) AS DATE) AS month,
       first(o ORDER BY day, file, line_no) AS open, max(h) AS high, min(l) AS low,
       last(c ORDER BY day, file, line_no) AS close, CAST(sum(v) AS BIGINT) AS total_volume
FROM q WHERE day IS NOT NULL AND o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL AND v IS NOT NULL
GROUP BY ALL
