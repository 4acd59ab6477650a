WITH t AS (
  SELECT f[2] AS item_id, CAST(sum(q * p) AS DECIMAL(38,2)) AS total_sales
  FROM (SELECT f, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS q, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(f[4] AS DECIMAL(12,2)) END AS p FROM (SELECT file, line_no, string_split(line, ',') AS f FROM pos_lines))
  WHERE q IS NOT NULL AND p IS NOT NULL GROUP BY f[2]),
r AS (SELECT *, greatest(total_sales, 0) AS counted, row_number() OVER w AS sales_rank,
             sum(greatest(total_sales, 0)) OVER w AS reached, sum(greatest(total_sales, 0)) OVER () AS everything
      FROM t WINDOW w AS (ORDER BY total_sales DESC, item_id))
SELECT item_id, total_sales, sales_rank,
       CASE WHEN everything > 0 THEN CAST(reached AS DOUBLE) / CAST(everything AS DOUBLE) END AS cum_share,
       CASE WHEN everything <= 0 THEN 'C' WHEN (reached - counted) * 100 < 80 * everything THEN 'A'
            WHEN (reached - counted) * 100 < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM r
