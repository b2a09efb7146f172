-- AUC per observation quarter by brute-force pair counting: each default scores 1 per non-default with a
-- lower PD and 1/2 per tie; oriented by the sign of the difference of mean PDs.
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
used AS (
  SELECT CAST(YEAR(obs_date) AS VARCHAR) || 'Q' || CAST(QUARTER(obs_date) AS VARCHAR) AS segment, predicted_pd AS s, default_12m = 1 AS is_def
  FROM cur WHERE predicted_pd IS NOT NULL AND default_12m IS NOT NULL
),
pairs AS (
  SELECT d.segment, SUM(CASE WHEN d.s > n.s THEN 1.0 WHEN d.s = n.s THEN 0.5 ELSE 0.0 END) AS conc
  FROM used d JOIN used n ON d.segment = n.segment AND d.is_def AND NOT n.is_def
  GROUP BY d.segment
),
cls AS (
  SELECT segment, COUNT(*) AS n_obs, SUM(CASE WHEN is_def THEN 1 ELSE 0 END) AS p,
         SUM(CASE WHEN is_def THEN 0 ELSE 1 END) AS q,
         AVG(CASE WHEN is_def THEN s END) AS mp, AVG(CASE WHEN NOT is_def THEN s END) AS mn
  FROM used GROUP BY segment
),
res AS (
  SELECT c.segment, c.n_obs, CAST(c.p AS BIGINT) AS n_defaults,
         CASE WHEN c.p > 0 AND c.q > 0 THEN COALESCE(pr.conc, 0) / (c.p * c.q) END AS auc_raw, c.mp, c.mn
  FROM cls c LEFT JOIN pairs pr ON c.segment = pr.segment
),
o AS (
  SELECT segment, n_obs, n_defaults, auc_raw,
         CASE WHEN auc_raw IS NULL THEN NULL WHEN mp > mn THEN auc_raw WHEN mp < mn THEN 1 - auc_raw ELSE 0.5 END AS auc
  FROM res
)
SELECT segment, n_obs, n_defaults, auc_raw, auc, 2 * auc - 1 AS gini,
       CASE WHEN auc IS NULL THEN 'N/A' WHEN ROUND(auc, 12) >= 0.70 THEN 'GREEN'
            WHEN ROUND(auc, 12) >= 0.60 THEN 'AMBER' ELSE 'RED' END AS rag_status
FROM o
