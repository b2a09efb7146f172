-- Mean PD against observed default rate per observation quarter over the current portfolio.
WITH cur AS (
  SELECT obs_date, CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS predicted_pd, default_12m
  FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) AS rn
        FROM loan_portfolio)
  WHERE rn = 1
)
SELECT CAST(YEAR(obs_date) AS VARCHAR) || 'Q' || CAST(QUARTER(obs_date) AS VARCHAR) AS cohort_quarter,
       COUNT(*) AS n_obs, COUNT(default_12m) AS n_labelled,
       AVG(predicted_pd) AS avg_pd, AVG(default_12m) AS observed_dr
FROM cur GROUP BY 1
