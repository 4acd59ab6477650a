WITH f AS (SELECT string_split(line, ',') AS f FROM call_lines),
l AS (SELECT DISTINCT least(f[1], f[2]) AS a, greatest(f[1], f[2]) AS b FROM f WHERE f[1] <> '' AND f[2] <> '' AND f[1] <> f[2]),
both_ways AS (SELECT a, b FROM l UNION ALL SELECT b, a FROM l),
n AS (SELECT a AS number, count(*) AS n_contacts FROM both_ways GROUP BY a),
t AS (SELECT x.a, x.b, y.b AS c FROM l x JOIN l y ON x.b = y.a JOIN l z ON z.a = x.a AND z.b = y.b),
c AS (SELECT number, count(*) AS n FROM (SELECT unnest([a, b, c]) AS number FROM t) GROUP BY number)
SELECT number, n_contacts, coalesce(c.n, 0) AS n_triangles,
       CASE WHEN n_contacts > 1 THEN 2.0::DOUBLE * coalesce(c.n, 0) / (n_contacts * (n_contacts - 1)) ELSE 0 END AS clustering
FROM n LEFT JOIN c USING (number)
