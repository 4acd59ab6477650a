WITH c AS (
  SELECT file, line_no, line, loaded_at, f[1] AS caller, f[2] AS callee, f[5] AS flag,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS start_ts, CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS end_ts, len(f) AS nf
  FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM call_lines)),
v AS (SELECT *, CAST((epoch(end_ts) - epoch(start_ts)) AS BIGINT) // 60 AS minutes
      FROM c WHERE nf >= 5 AND start_ts IS NOT NULL AND end_ts IS NOT NULL)
SELECT flag, count(*) AS n_calls, CAST(sum(minutes) AS BIGINT) AS total_minutes FROM v GROUP BY flag
