-- Overridden current rows by direction of the override.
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
eff AS (
  SELECT facility_id, obs_date, override_id, pd_model, pd_final, decided_at FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY decided_at DESC, override_id DESC) AS rn
    FROM override_log WHERE UPPER(TRIM(decision)) = 'APPROVED' AND pd_final IS NOT NULL)
  WHERE rn = 1
),
m AS (
  SELECT c.default_12m, c.predicted_pd AS pd_pre, e.facility_id IS NOT NULL AS overridden,
         CASE WHEN e.facility_id IS NOT NULL THEN e.pd_final ELSE c.predicted_pd END AS pd_post
  FROM cur c LEFT JOIN eff e ON c.facility_id = e.facility_id AND c.obs_date = e.obs_date
)
SELECT CASE WHEN pd_post < 0.95 * pd_pre THEN 'Risk Downgraded' WHEN pd_post > 1.05 * pd_pre THEN 'Risk Upgraded'
            ELSE 'No Material Change' END AS direction,
       COUNT(*) AS n_overrides, 100.0 * AVG(default_12m) AS default_rate_pct,
       100.0 * AVG(pd_pre) AS avg_original_pd, 100.0 * AVG(pd_post) AS avg_final_pd
FROM m WHERE overridden GROUP BY 1
