-- Loads of each key in order; those that change a value open a version.
WITH loads AS (
  SELECT DISTINCT facility_id, obs_date, loaded_at, customer_id, segment, industry, region, rating_grade, predicted_pd, default_12m, predicted_lgd, realized_lgd, recovery_months, credit_limit, current_drawn, predicted_ccf, ead_realized
  FROM (SELECT * REPLACE (CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS predicted_pd, CASE WHEN isnan(predicted_lgd) THEN NULL ELSE predicted_lgd END AS predicted_lgd, CASE WHEN isnan(realized_lgd) THEN NULL ELSE realized_lgd END AS realized_lgd, CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit, CASE WHEN isnan(current_drawn) THEN NULL ELSE current_drawn END AS current_drawn, CASE WHEN isnan(predicted_ccf) THEN NULL ELSE predicted_ccf END AS predicted_ccf, CASE WHEN isnan(ead_realized) THEN NULL ELSE ead_realized END AS ead_realized,
                          UPPER(TRIM(segment)) AS segment, UPPER(TRIM(industry)) AS industry, UPPER(TRIM(region)) AS region) FROM loan_portfolio)
),
compared AS (
  SELECT *, row_number() OVER loads AS n, concat_ws(',',
         CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER loads THEN 'customer_id' END,
         CASE WHEN segment IS DISTINCT FROM lag(segment) OVER loads THEN 'segment' END,
         CASE WHEN industry IS DISTINCT FROM lag(industry) OVER loads THEN 'industry' END,
         CASE WHEN region IS DISTINCT FROM lag(region) OVER loads THEN 'region' END,
         CASE WHEN rating_grade IS DISTINCT FROM lag(rating_grade) OVER loads THEN 'rating_grade' END,
         CASE WHEN predicted_pd IS DISTINCT FROM lag(predicted_pd) OVER loads THEN 'predicted_pd' END,
         CASE WHEN default_12m IS DISTINCT FROM lag(default_12m) OVER loads THEN 'default_12m' END,
         CASE WHEN predicted_lgd IS DISTINCT FROM lag(predicted_lgd) OVER loads THEN 'predicted_lgd' END,
         CASE WHEN realized_lgd IS DISTINCT FROM lag(realized_lgd) OVER loads THEN 'realized_lgd' END,
         CASE WHEN recovery_months IS DISTINCT FROM lag(recovery_months) OVER loads THEN 'recovery_months' END,
         CASE WHEN credit_limit IS DISTINCT FROM lag(credit_limit) OVER loads THEN 'credit_limit' END,
         CASE WHEN current_drawn IS DISTINCT FROM lag(current_drawn) OVER loads THEN 'current_drawn' END,
         CASE WHEN predicted_ccf IS DISTINCT FROM lag(predicted_ccf) OVER loads THEN 'predicted_ccf' END,
         CASE WHEN ead_realized IS DISTINCT FROM lag(ead_realized) OVER loads THEN 'ead_realized' END) AS changes
  FROM loads WINDOW loads AS (PARTITION BY facility_id, obs_date ORDER BY loaded_at)
)
SELECT facility_id, obs_date, row_number() OVER loads AS version, loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to,
       CASE WHEN n > 1 THEN changes END AS changed_columns, customer_id, segment, industry, region, rating_grade, predicted_pd, default_12m, predicted_lgd, realized_lgd, recovery_months, credit_limit, current_drawn, predicted_ccf, ead_realized
FROM compared WHERE n = 1 OR changes <> ''
WINDOW loads AS (PARTITION BY facility_id, obs_date ORDER BY loaded_at)
