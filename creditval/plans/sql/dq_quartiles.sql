-- Exact quartiles by the averaged empirical definition, from row numbers.
WITH long AS (
  SELECT 'rating_grade' AS variable, CAST(rating_grade AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'predicted_pd' AS variable, CAST(predicted_pd AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'default_12m' AS variable, CAST(default_12m AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'predicted_lgd' AS variable, CAST(predicted_lgd AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'realized_lgd' AS variable, CAST(realized_lgd AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'recovery_months' AS variable, CAST(recovery_months AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'credit_limit' AS variable, CAST(credit_limit AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'current_drawn' AS variable, CAST(current_drawn AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'predicted_ccf' AS variable, CAST(predicted_ccf AS DOUBLE) AS x FROM loan_portfolio
  UNION ALL SELECT 'ead_realized' AS variable, CAST(ead_realized AS DOUBLE) AS x FROM loan_portfolio
),
r AS (
  SELECT variable, x, row_number() OVER (PARTITION BY variable ORDER BY x) AS rn, COUNT(*) OVER (PARTITION BY variable) AS n
  FROM long WHERE x IS NOT NULL AND NOT isnan(x)
),
q AS (
  SELECT variable,
         AVG(CASE WHEN (n * 0.25 = FLOOR(n * 0.25) AND rn IN (n * 0.25, n * 0.25 + 1))
                    OR (n * 0.25 <> FLOOR(n * 0.25) AND rn = CEIL(n * 0.25)) THEN x END) AS q1,
         AVG(CASE WHEN (n * 0.75 = FLOOR(n * 0.75) AND rn IN (n * 0.75, n * 0.75 + 1))
                    OR (n * 0.75 <> FLOOR(n * 0.75) AND rn = CEIL(n * 0.75)) THEN x END) AS q3
  FROM r GROUP BY variable
),
names AS (SELECT DISTINCT variable FROM long)
SELECT n.variable, q.q1, q.q3 FROM names n LEFT JOIN q USING (variable)
