WITH r AS (
  SELECT file, line_no, line, loaded_at, f[1] AS vehicle_id, CASE WHEN regexp_full_match(f[2], '\x20*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\x20*') THEN TRY_CAST(regexp_replace(regexp_replace(f[2], '^\x20+|\x20+$', '', 'g'), '[fFdD]$', '') AS FLOAT) END AS speed,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS reading_ts, f[4] AS camera_id, len(f) AS nf
  FROM (SELECT file, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM speed_lines)),
v AS (SELECT * FROM r WHERE nf >= 2 AND speed IS NOT NULL)
SELECT file, line_no, vehicle_id, speed, reading_ts, camera_id, loaded_at FROM v
