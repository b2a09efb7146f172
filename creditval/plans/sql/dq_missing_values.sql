-- Missing share (NULL or NaN) of each numeric and date column.
WITH m AS (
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
)
SELECT variable, n_missing, 100.0 * n_missing / n AS pct_missing,
       CASE WHEN 100.0 * n_missing / n > 5 THEN 'FAIL' WHEN 100.0 * n_missing / n > 1 THEN 'WARNING' ELSE 'PASS' END AS result
FROM m
