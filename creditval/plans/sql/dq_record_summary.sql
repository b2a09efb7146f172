-- Rows, date range and distinct observation dates of the delivered portfolio.
SELECT COUNT(*) AS n_records, MIN(obs_date) AS min_date, MAX(obs_date) AS max_date,
       COUNT(DISTINCT obs_date) AS n_periods, COUNT(*) >= 1000 AS sample_ok
FROM loan_portfolio
