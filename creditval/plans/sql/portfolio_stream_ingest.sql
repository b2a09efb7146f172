-- Current base kept by the portfolio stream: per key the row with the latest load, unchanged.
SELECT facility_id, customer_id, obs_date, cohort_quarter, segment, industry, region, rating_grade,
       predicted_pd, default_12m, predicted_lgd, realized_lgd, recovery_months, credit_limit,
       current_drawn, predicted_ccf, ead_realized, loaded_at, source_file, analyst_note
FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) AS rn
      FROM loan_portfolio)
WHERE rn = 1
