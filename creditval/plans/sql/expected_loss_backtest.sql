-- Expected and realized credit loss per segment and year, row by row.
WITH cur AS (
  SELECT * REPLACE (CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS predicted_pd, CASE WHEN isnan(predicted_lgd) THEN NULL ELSE predicted_lgd END AS predicted_lgd, CASE WHEN isnan(realized_lgd) THEN NULL ELSE realized_lgd END AS realized_lgd, CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit, CASE WHEN isnan(current_drawn) THEN NULL ELSE current_drawn END AS current_drawn, CASE WHEN isnan(predicted_ccf) THEN NULL ELSE predicted_ccf END AS predicted_ccf, CASE WHEN isnan(ead_realized) THEN NULL ELSE ead_realized END AS ead_realized)
  FROM (SELECT * FROM loan_portfolio QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) = 1)
),
counted AS (
  SELECT *, UPPER(TRIM(segment)) AS seg, year(obs_date) AS y, current_drawn + GREATEST(credit_limit - current_drawn, 0) * predicted_ccf AS exposure
  FROM cur
  WHERE default_12m IS NOT NULL AND credit_limit IS NOT NULL AND current_drawn IS NOT NULL AND predicted_ccf IS NOT NULL AND predicted_pd BETWEEN 0 AND 1
),
lgds AS (SELECT seg, AVG(CASE WHEN default_12m = 1 THEN predicted_lgd END) AS lgd FROM counted GROUP BY ALL),
losses AS (
  SELECT c.seg AS segment, c.y AS year, COUNT(*) AS n_obs, SUM(default_12m) AS n_defaults,
         COUNT(*) FILTER (default_12m = 1 AND (realized_lgd IS NULL OR ead_realized IS NULL)) AS n_open,
         SUM(predicted_pd * lgd * exposure) AS expected_loss,
         CASE WHEN ANY_VALUE(lgd) IS NOT NULL
              THEN SUM(CASE WHEN default_12m = 1 THEN COALESCE(realized_lgd, lgd) * COALESCE(ead_realized, exposure) ELSE 0 END) END AS realized_loss
  FROM counted c JOIN lgds l ON c.seg IS NOT DISTINCT FROM l.seg GROUP BY ALL
)
SELECT *, CASE WHEN expected_loss <> 0 THEN realized_loss / expected_loss END AS loss_ratio FROM losses
