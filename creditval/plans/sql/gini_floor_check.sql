-- Overall Gini against the 0.40 floor (AUC by pair counting).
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
used AS (SELECT predicted_pd AS s, default_12m = 1 AS is_def FROM cur WHERE predicted_pd IS NOT NULL AND default_12m IS NOT NULL),
pairs AS (SELECT SUM(CASE WHEN d.s > n.s THEN 1.0 WHEN d.s = n.s THEN 0.5 ELSE 0.0 END) AS conc
          FROM used d JOIN used n ON d.is_def AND NOT n.is_def),
cls AS (SELECT SUM(CASE WHEN is_def THEN 1 ELSE 0 END) AS p, SUM(CASE WHEN is_def THEN 0 ELSE 1 END) AS q,
               AVG(CASE WHEN is_def THEN s END) AS mp, AVG(CASE WHEN NOT is_def THEN s END) AS mn FROM used),
r AS (SELECT CASE WHEN p > 0 AND q > 0 THEN conc / (p * q) END AS raw, mp, mn FROM cls, pairs),
g AS (SELECT 2 * (CASE WHEN raw IS NULL THEN NULL WHEN mp > mn THEN raw WHEN mp < mn THEN 1 - raw ELSE 0.5 END) - 1 AS gini FROM r)
SELECT gini, 0.40 AS gini_floor, ROUND(gini, 12) >= 0.40 AS passes FROM g
