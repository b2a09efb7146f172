-- CCF and EAD accuracy per value of each segmentation column.
WITH cur AS (
  SELECT * REPLACE (CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit, CASE WHEN isnan(current_drawn) THEN NULL ELSE current_drawn END AS current_drawn, CASE WHEN isnan(predicted_ccf) THEN NULL ELSE predicted_ccf END AS predicted_ccf, CASE WHEN isnan(ead_realized) THEN NULL ELSE ead_realized END AS ead_realized)
  FROM (SELECT * FROM loan_portfolio QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) = 1)
),
ccf AS (
  SELECT *, credit_limit - current_drawn AS undrawn, LEAST(GREATEST((ead_realized - current_drawn) / (credit_limit - current_drawn), 0.0), 1.5) AS realized
  FROM cur
  WHERE default_12m = 1 AND credit_limit IS NOT NULL AND current_drawn IS NOT NULL AND ead_realized IS NOT NULL AND credit_limit - current_drawn > 0
),
stacked AS (
  SELECT unnest([{'d': 'segment', 'v': UPPER(TRIM(segment))}, {'d': 'industry', 'v': UPPER(TRIM(industry))}, {'d': 'region', 'v': UPPER(TRIM(region))},
                 {'d': 'rating_grade', 'v': CAST(rating_grade AS VARCHAR)}]) AS cell,
         predicted_ccf AS predicted, realized, current_drawn + undrawn * predicted_ccf AS ead_p, current_drawn + undrawn * realized AS ead_r
  FROM ccf
),
a AS (
  SELECT cell.d AS dimension, cell.v AS value, COUNT(*) AS n_defaults, 100 * AVG(predicted) AS predicted_ccf, 100 * AVG(realized) AS realized_ccf,
         100 * AVG(ABS(realized - predicted)) AS mae, COUNT(predicted) AS np, COVAR_POP(predicted, realized) AS cxy, VAR_POP(predicted) AS vx,
         VAR_POP(CASE WHEN predicted IS NOT NULL THEN realized END) AS vy, AVG(ead_p) AS avg_ead_predicted, AVG(ead_r) AS avg_ead_realized
  FROM stacked GROUP BY ALL
)
SELECT dimension, value, n_defaults, predicted_ccf, realized_ccf, realized_ccf - predicted_ccf AS bias, mae,
       CASE WHEN np >= 2 AND vx > 0 AND vy > 0 THEN cxy / (SQRT(vx) * SQRT(vy)) END AS correlation,
       CASE WHEN realized_ccf - predicted_ccf IS NULL THEN 'N/A'
            WHEN ROUND(ABS(realized_ccf - predicted_ccf) / 100, 12) <= 0.05 THEN 'GREEN'
            WHEN ROUND(ABS(realized_ccf - predicted_ccf) / 100, 12) <= 0.10 THEN 'AMBER' ELSE 'RED' END AS rag_status,
       avg_ead_predicted, avg_ead_realized, CASE WHEN avg_ead_predicted <> 0 THEN avg_ead_realized / avg_ead_predicted END AS ead_ratio
FROM a
