WITH r AS (
  SELECT DISTINCT file, line_no, f[1] AS vehicle_id, f[4] AS camera, CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS seen FROM (SELECT file, line_no, string_split(line, ',') AS f FROM speed_lines)),
v AS (SELECT * FROM r WHERE vehicle_id <> '' AND camera <> '' AND seen IS NOT NULL),
g AS (SELECT *, coalesce(seen - lag(seen) OVER w >= INTERVAL 30 MINUTE, true) AS opens FROM v
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY seen, camera, file, line_no)),
t AS (SELECT *, sum(opens::INT) OVER (PARTITION BY vehicle_id ORDER BY seen, camera, file, line_no) AS trip FROM g)
SELECT vehicle_id, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS n_readings,
       list(camera ORDER BY seen, camera) AS cameras
FROM t GROUP BY vehicle_id, trip
