-- Observation quarter of every delivered row.
SELECT facility_id, obs_date, loaded_at,
       CAST(YEAR(obs_date) AS VARCHAR) || 'Q' || CAST(QUARTER(obs_date) AS VARCHAR) AS cohort_quarter
FROM loan_portfolio
