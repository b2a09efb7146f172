-- Missing share of loss, recovery and exposure columns on defaulted rows.
WITH m AS (
  SELECT 'predicted_lgd' AS variable, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE predicted_lgd IS NULL OR isnan(predicted_lgd)) AS n_missing FROM loan_portfolio WHERE default_12m = 1
  UNION ALL SELECT 'realized_lgd' AS variable, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE realized_lgd IS NULL OR isnan(realized_lgd)) AS n_missing FROM loan_portfolio WHERE default_12m = 1
  UNION ALL SELECT 'recovery_months' AS variable, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE recovery_months IS NULL) AS n_missing FROM loan_portfolio WHERE default_12m = 1
  UNION ALL SELECT 'ead_realized' AS variable, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE ead_realized IS NULL OR isnan(ead_realized)) AS n_missing FROM loan_portfolio WHERE default_12m = 1
)
SELECT variable, n_rows, n_missing, CASE WHEN n_rows > 0 THEN 100.0 * n_missing / n_rows END AS pct_missing,
       CASE WHEN n_rows = 0 THEN NULL WHEN 100.0 * n_missing / n_rows > 5 THEN 'FAIL'
            WHEN 100.0 * n_missing / n_rows > 1 THEN 'WARNING' ELSE 'PASS' END AS result
FROM m
