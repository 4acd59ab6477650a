WITH c AS (
  SELECT DISTINCT file, line_no, len(f) AS nf, CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS s, CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS e FROM (SELECT file, line_no, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM call_lines)),
v AS (SELECT * FROM c WHERE nf >= 5 AND e > s),
hours AS (SELECT DISTINCT date_trunc('hour', s) AS h FROM v),
moments AS (SELECT h, h AS m FROM hours UNION SELECT date_trunc('hour', s), s FROM v),
n AS (SELECT h, m, count(*) AS n FROM moments JOIN v ON s <= m AND e > m GROUP BY h, m)
SELECT h AS hour_start, max(n) AS peak_calls, arg_max(m, (n, -epoch(m))) AS peak_at FROM n GROUP BY h
