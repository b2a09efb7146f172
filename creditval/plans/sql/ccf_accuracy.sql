-- CCF bias, MAE, correlation and grade.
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
ccf AS (
  SELECT facility_id, obs_date, segment, credit_limit - current_drawn AS undrawn, predicted_ccf, current_drawn,
         LEAST(GREATEST((ead_realized - current_drawn) / (credit_limit - current_drawn), 0.0), 1.5) AS realized_ccf
  FROM cur
  WHERE default_12m = 1 AND credit_limit IS NOT NULL AND current_drawn IS NOT NULL AND ead_realized IS NOT NULL
    AND credit_limit - current_drawn > 0
),
pop AS (SELECT *, current_drawn + undrawn * predicted_ccf AS ead_predicted,
               current_drawn + undrawn * realized_ccf AS ead_realized FROM ccf),
a AS (
  SELECT COUNT(*) AS n_defaults, 100.0 * AVG(predicted_ccf) AS predicted_ccf, 100.0 * AVG(realized_ccf) AS realized_ccf,
         100.0 * AVG(ABS(realized_ccf - predicted_ccf)) AS mae, COUNT(predicted_ccf) AS np,
         COVAR_POP(predicted_ccf, realized_ccf) AS cxy,
         VAR_POP(predicted_ccf) AS vx, VAR_POP(CASE WHEN predicted_ccf IS NOT NULL THEN realized_ccf END) AS vy
  FROM pop
)
SELECT n_defaults, predicted_ccf, realized_ccf, realized_ccf - predicted_ccf AS bias, mae,
       CASE WHEN np >= 2 AND vx > 0 AND vy > 0 THEN cxy / (SQRT(vx) * SQRT(vy)) END AS correlation,
       CASE WHEN realized_ccf - predicted_ccf IS NULL THEN 'N/A'
            WHEN ROUND(ABS(realized_ccf - predicted_ccf) / 100, 12) <= 0.05 THEN 'GREEN'
            WHEN ROUND(ABS(realized_ccf - predicted_ccf) / 100, 12) <= 0.10 THEN 'AMBER' ELSE 'RED' END AS rag_status
FROM a
