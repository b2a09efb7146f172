-- Failed data-quality checks of the delivered portfolio in one table.
WITH miss AS (
  SELECT 'facility_id' AS variable, COUNT(*) FILTER (WHERE facility_id IS NULL) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'customer_id' AS variable, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'obs_date' AS variable, COUNT(*) FILTER (WHERE obs_date IS NULL) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'rating_grade' AS variable, COUNT(*) FILTER (WHERE rating_grade IS NULL) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'predicted_pd' AS variable, COUNT(*) FILTER (WHERE predicted_pd IS NULL OR isnan(predicted_pd)) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'default_12m' AS variable, COUNT(*) FILTER (WHERE default_12m IS NULL) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'predicted_lgd' AS variable, COUNT(*) FILTER (WHERE predicted_lgd IS NULL OR isnan(predicted_lgd)) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'realized_lgd' AS variable, COUNT(*) FILTER (WHERE realized_lgd IS NULL OR isnan(realized_lgd)) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'recovery_months' AS variable, COUNT(*) FILTER (WHERE recovery_months IS NULL) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'credit_limit' AS variable, COUNT(*) FILTER (WHERE credit_limit IS NULL OR isnan(credit_limit)) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'current_drawn' AS variable, COUNT(*) FILTER (WHERE current_drawn IS NULL OR isnan(current_drawn)) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'predicted_ccf' AS variable, COUNT(*) FILTER (WHERE predicted_ccf IS NULL OR isnan(predicted_ccf)) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'ead_realized' AS variable, COUNT(*) FILTER (WHERE ead_realized IS NULL OR isnan(ead_realized)) AS n_missing, COUNT(*) AS n FROM loan_portfolio
  UNION ALL SELECT 'loaded_at' AS variable, COUNT(*) FILTER (WHERE loaded_at IS NULL) AS n_missing, COUNT(*) AS n FROM loan_portfolio
),
mv AS (SELECT variable, n_missing, 100.0 * n_missing / n AS pct FROM miss),
k AS (SELECT facility_id, obs_date, COUNT(*) AS c FROM loan_portfolio GROUP BY 1, 2),
dup AS (SELECT CAST(SUM(c) AS BIGINT) - COUNT(*) AS n_dupes, 100.0 * (SUM(c) - COUNT(*)) / SUM(c) AS pct FROM k),
pdv AS (SELECT CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS x FROM loan_portfolio),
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
                CASE WHEN 100.0 * n_outliers / n_valid > 2 THEN 'WARNING' ELSE 'PASS' END AS result FROM o),
rng AS (SELECT COUNT(*) FILTER (WHERE x < 0.0003 OR x > 1) AS n_viol FROM pdv)
SELECT 'Missing Values' AS check_name, variable, 'FAIL' AS result,
       'Missing rate ' || printf('%.1f', ROUND(pct, 1)) || ' % exceeds 5%' AS detail,
       CAST(n_missing AS BIGINT) AS records_affected, pct AS pct_affected
FROM mv WHERE pct > 5
UNION ALL
SELECT 'Duplicates', 'facility_id obs_date', CASE WHEN pct > 1 THEN 'FAIL' ELSE 'WARNING' END,
       CAST(n_dupes AS VARCHAR) || ' duplicates found (' || printf('%.2f', ROUND(pct, 2)) || '%)', n_dupes, pct
FROM dup WHERE n_dupes > 0
UNION ALL
SELECT 'Outliers', 'predicted_pd', 'WARNING', printf('%.2f', ROUND(outlier_pct, 2)) || '% outside 3xIQR',
       CAST(n_outliers AS BIGINT), outlier_pct
FROM outl WHERE result = 'WARNING'
UNION ALL
SELECT 'PD Range', 'predicted_pd', 'FAIL', CAST(n_viol AS VARCHAR) || ' values outside [0.03%, 100%]',
       CAST(n_viol AS BIGINT), CAST(NULL AS DOUBLE)
FROM rng WHERE n_viol > 0
