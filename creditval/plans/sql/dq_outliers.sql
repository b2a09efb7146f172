-- PDs strictly outside the 3 x IQR fences around the exact quartiles.
WITH pdv AS (SELECT CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS x FROM loan_portfolio),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS rn, COUNT(*) OVER () AS n FROM pdv WHERE x IS NOT NULL),
q AS (
  SELECT AVG(CASE WHEN (n * 0.25 = FLOOR(n * 0.25) AND rn IN (n * 0.25, n * 0.25 + 1))
                    OR (n * 0.25 <> FLOOR(n * 0.25) AND rn = CEIL(n * 0.25)) THEN x END) AS q1,
         AVG(CASE WHEN (n * 0.75 = FLOOR(n * 0.75) AND rn IN (n * 0.75, n * 0.75 + 1))
                    OR (n * 0.75 <> FLOOR(n * 0.75) AND rn = CEIL(n * 0.75)) THEN x END) AS q3
  FROM r
),
f AS (SELECT q1, q3, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence FROM q),
o AS (
  SELECT f.q1, f.q3, f.lower_fence, f.upper_fence, COUNT(p.x) AS n_valid,
         COUNT(*) FILTER (WHERE p.x < f.lower_fence OR p.x > f.upper_fence) AS n_outliers
  FROM pdv p, f GROUP BY 1, 2, 3, 4
),
outl AS (SELECT *, 100.0 * n_outliers / n_valid AS outlier_pct,
                CASE WHEN 100.0 * n_outliers / n_valid > 2 THEN 'WARNING' ELSE 'PASS' END AS result FROM o)
SELECT * FROM outl
