-- AUC, by the ranks of defaulted rows, and calibration of the PDs before and after overrides.
WITH cur AS (
  SELECT * REPLACE (CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS predicted_pd)
  FROM (SELECT * FROM loan_portfolio QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) = 1)
),
effective AS (
  SELECT facility_id, obs_date, pd_final FROM override_log
  WHERE UPPER(TRIM(decision)) = 'APPROVED' AND pd_final IS NOT NULL AND NOT isnan(pd_final)
  QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY decided_at DESC, override_id DESC) = 1
),
matched AS (
  SELECT c.default_12m AS y, c.predicted_pd, e.pd_final FROM cur c LEFT JOIN effective e USING (facility_id, obs_date)
  WHERE c.predicted_pd IS NOT NULL AND c.default_12m IS NOT NULL
),
stacked AS (
  SELECT 'All' AS population, 'Model' AS pd_stage, predicted_pd AS p, y FROM matched
  UNION ALL SELECT 'All', 'Final', COALESCE(pd_final, predicted_pd), y FROM matched
  UNION ALL SELECT 'Overridden', 'Model', predicted_pd, y FROM matched WHERE pd_final IS NOT NULL
  UNION ALL SELECT 'Overridden', 'Final', pd_final, y FROM matched WHERE pd_final IS NOT NULL
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY population, pd_stage ORDER BY p) + (COUNT(*) OVER (PARTITION BY population, pd_stage, p) - 1) / 2 AS r FROM stacked
),
a AS (
  SELECT population, pd_stage, COUNT(*) AS n, SUM(y) AS d, SUM(CASE WHEN y = 1 THEN r END) AS ranks, AVG(p) AS p, AVG(y) AS dr,
         AVG(CASE WHEN y = 1 THEN p END) - AVG(CASE WHEN y = 0 THEN p END) AS ahead
  FROM ranked GROUP BY ALL
),
frame AS (SELECT unnest(['All', 'All', 'Overridden', 'Overridden']) AS population, unnest(['Model', 'Final', 'Model', 'Final']) AS pd_stage),
measured AS (
  SELECT *, CASE WHEN d > 0 AND n > d THEN (ranks - d * (d + 1) / 2) / (d * (n - d)) END AS raw FROM frame LEFT JOIN a USING (population, pd_stage)
),
oriented AS (SELECT *, CASE WHEN raw IS NULL THEN NULL WHEN ahead > 0 THEN raw WHEN ahead < 0 THEN 1 - raw ELSE 0.5 END AS auc FROM measured)
SELECT population, pd_stage, COALESCE(n, 0) AS n_obs, COALESCE(d, 0) AS n_defaults, raw AS auc_raw, auc, 2 * auc - 1 AS gini,
       CASE WHEN auc IS NULL THEN 'N/A' WHEN ROUND(auc, 12) >= 0.7 THEN 'GREEN' WHEN ROUND(auc, 12) >= 0.6 THEN 'AMBER' ELSE 'RED' END AS rag_status,
       100 * p AS avg_pd_pct, 100 * dr AS observed_dr_pct, 100 * (dr - p) AS bias_pct
FROM oriented
