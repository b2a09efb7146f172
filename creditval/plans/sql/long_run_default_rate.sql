-- Plain mean of yearly default rates per rating grade against its mean PD.
WITH cur AS (
  SELECT * REPLACE (CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS predicted_pd)
  FROM (SELECT * FROM loan_portfolio QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) = 1)
),
known AS (SELECT * FROM cur WHERE rating_grade IS NOT NULL AND default_12m IS NOT NULL),
rates AS (SELECT rating_grade, year(obs_date) AS y, AVG(default_12m) AS dr FROM known GROUP BY ALL),
long_run AS (SELECT rating_grade, COUNT(*) AS n_years, 100 * AVG(dr) AS long_run_dr_pct FROM rates GROUP BY ALL),
pds AS (SELECT rating_grade, COUNT(*) AS n_obs, SUM(default_12m) AS n_defaults, 100 * AVG(predicted_pd) AS predicted_pd_pct FROM known GROUP BY ALL),
both_sides AS (SELECT *, long_run_dr_pct - predicted_pd_pct AS bias_pct FROM long_run JOIN pds USING (rating_grade))
SELECT rating_grade, n_years, n_obs, n_defaults, long_run_dr_pct, predicted_pd_pct, bias_pct,
       CASE WHEN bias_pct IS NULL THEN 'N/A' WHEN ROUND(ABS(bias_pct) / 100, 12) <= 0.01 THEN 'GREEN'
            WHEN ROUND(ABS(bias_pct) / 100, 12) <= 0.02 THEN 'AMBER' ELSE 'RED' END AS rag_status
FROM both_sides
