-- LGD bias, MAE, RMSE, Pearson correlation and grade per value of each segmentation column.
WITH cur AS (
  SELECT facility_id, customer_id, obs_date, cohort_quarter, segment, industry, region, rating_grade,
         CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS predicted_pd,
         default_12m,
         CASE WHEN isnan(predicted_lgd) THEN NULL ELSE predicted_lgd END AS predicted_lgd,
         CASE WHEN isnan(realized_lgd) THEN NULL ELSE realized_lgd END AS realized_lgd,
         recovery_months,
         CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit,
         CASE WHEN isnan(current_drawn) THEN NULL ELSE current_drawn END AS current_drawn,
         CASE WHEN isnan(predicted_ccf) THEN NULL ELSE predicted_ccf END AS predicted_ccf,
         CASE WHEN isnan(ead_realized) THEN NULL ELSE ead_realized END AS ead_realized,
         loaded_at, source_file, analyst_note
  FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) AS rn
        FROM loan_portfolio)
  WHERE rn = 1
),
pop AS (SELECT * FROM cur WHERE default_12m = 1 AND realized_lgd IS NOT NULL),
stacked AS (
  SELECT 'segment' AS dimension, UPPER(TRIM(segment)) AS value, predicted_lgd, realized_lgd FROM pop
  UNION ALL SELECT 'industry', UPPER(TRIM(industry)), predicted_lgd, realized_lgd FROM pop
  UNION ALL SELECT 'region', UPPER(TRIM(region)), predicted_lgd, realized_lgd FROM pop
  UNION ALL SELECT 'rating_grade', CAST(rating_grade AS VARCHAR), predicted_lgd, realized_lgd FROM pop
),
a AS (
  SELECT dimension, value, COUNT(*) AS n_defaults, 100.0 * AVG(predicted_lgd) AS predicted_lgd, 100.0 * AVG(realized_lgd) AS realized_lgd,
         100.0 * AVG(CASE WHEN predicted_lgd IS NOT NULL THEN ABS(realized_lgd - predicted_lgd) END) AS mae,
         100.0 * SQRT(AVG(CASE WHEN predicted_lgd IS NOT NULL THEN (realized_lgd - predicted_lgd) ^ 2 END)) AS rmse,
         COUNT(predicted_lgd) AS np,
         COVAR_POP(predicted_lgd, realized_lgd) AS cxy,
         VAR_POP(CASE WHEN predicted_lgd IS NOT NULL THEN predicted_lgd END) AS vx,
         VAR_POP(CASE WHEN predicted_lgd IS NOT NULL THEN realized_lgd END) AS vy
  FROM stacked WHERE value IS NOT NULL
  GROUP BY dimension, value
)
SELECT dimension, value, n_defaults, predicted_lgd, realized_lgd, realized_lgd - predicted_lgd AS bias, mae, rmse,
       CASE WHEN np >= 2 AND vx > 0 AND vy > 0 THEN cxy / (SQRT(vx) * SQRT(vy)) END AS correlation,
       CASE WHEN realized_lgd - predicted_lgd IS NULL THEN 'N/A'
            WHEN ROUND(ABS(realized_lgd - predicted_lgd) / 100, 12) <= 0.05 THEN 'GREEN'
            WHEN ROUND(ABS(realized_lgd - predicted_lgd) / 100, 12) <= 0.10 THEN 'AMBER' ELSE 'RED' END AS rag_status
FROM a
