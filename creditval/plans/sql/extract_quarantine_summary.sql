-- Rejected delivery lines per file and first failing column.
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at, record_no) AS rn
    FROM portfolio_extract)
  WHERE rn = 1
),
c AS (
  SELECT record_no, file_name, line_no, received_at,
    CASE WHEN facility_id IS NULL OR UPPER(TRIM(facility_id)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(facility_id) END AS facility_id,
    CASE WHEN customer_id IS NULL OR UPPER(TRIM(customer_id)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(customer_id) END AS customer_id,
    CASE WHEN obs_date IS NULL OR UPPER(TRIM(obs_date)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(obs_date) END AS obs_date,
    CASE WHEN segment IS NULL OR UPPER(TRIM(segment)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(segment) END AS segment,
    CASE WHEN industry IS NULL OR UPPER(TRIM(industry)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(industry) END AS industry,
    CASE WHEN region IS NULL OR UPPER(TRIM(region)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(region) END AS region,
    CASE WHEN rating_grade IS NULL OR UPPER(TRIM(rating_grade)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(rating_grade) END AS rating_grade,
    CASE WHEN predicted_pd IS NULL OR UPPER(TRIM(predicted_pd)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(predicted_pd) END AS predicted_pd,
    CASE WHEN default_12m IS NULL OR UPPER(TRIM(default_12m)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(default_12m) END AS default_12m,
    CASE WHEN predicted_lgd IS NULL OR UPPER(TRIM(predicted_lgd)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(predicted_lgd) END AS predicted_lgd,
    CASE WHEN realized_lgd IS NULL OR UPPER(TRIM(realized_lgd)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(realized_lgd) END AS realized_lgd,
    CASE WHEN recovery_months IS NULL OR UPPER(TRIM(recovery_months)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(recovery_months) END AS recovery_months,
    CASE WHEN credit_limit IS NULL OR UPPER(TRIM(credit_limit)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(credit_limit) END AS credit_limit,
    CASE WHEN current_drawn IS NULL OR UPPER(TRIM(current_drawn)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(current_drawn) END AS current_drawn,
    CASE WHEN predicted_ccf IS NULL OR UPPER(TRIM(predicted_ccf)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(predicted_ccf) END AS predicted_ccf,
    CASE WHEN ead_realized IS NULL OR UPPER(TRIM(ead_realized)) IN ('', 'NULL', 'N/A') THEN NULL ELSE TRIM(ead_realized) END AS ead_realized
  FROM lines
),
v AS (
  SELECT record_no, file_name, line_no, received_at,
    TRY_CAST(facility_id AS BIGINT) AS facility_id,
    TRY_CAST(customer_id AS BIGINT) AS customer_id,
    CAST(COALESCE(CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(obs_date, '%Y-%m-%d') END, CASE WHEN regexp_full_match(obs_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(obs_date, '%d/%m/%Y') END, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_STRPTIME(obs_date, '%Y%m%d') END) AS DATE) AS obs_date,
    UPPER(segment) AS segment,
    UPPER(industry) AS industry,
    UPPER(region) AS region,
    TRY_CAST(rating_grade AS INTEGER) AS rating_grade,
    (CASE WHEN predicted_pd LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(predicted_pd, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(predicted_pd, '%$', ''), ',', '') AS DOUBLE) END) AS predicted_pd,
    CASE WHEN UPPER(default_12m) IN ('0', 'N') THEN 0 WHEN UPPER(default_12m) IN ('1', 'Y') THEN 1 END AS default_12m,
    (CASE WHEN predicted_lgd LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(predicted_lgd, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(predicted_lgd, '%$', ''), ',', '') AS DOUBLE) END) AS predicted_lgd,
    (CASE WHEN realized_lgd LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(realized_lgd, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(realized_lgd, '%$', ''), ',', '') AS DOUBLE) END) AS realized_lgd,
    CAST((CASE WHEN recovery_months LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(recovery_months, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(recovery_months, '%$', ''), ',', '') AS DOUBLE) END) AS INTEGER) AS recovery_months,
    (CASE WHEN credit_limit LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(credit_limit, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(credit_limit, '%$', ''), ',', '') AS DOUBLE) END) AS credit_limit,
    (CASE WHEN current_drawn LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(current_drawn, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(current_drawn, '%$', ''), ',', '') AS DOUBLE) END) AS current_drawn,
    (CASE WHEN predicted_ccf LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(predicted_ccf, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(predicted_ccf, '%$', ''), ',', '') AS DOUBLE) END) AS predicted_ccf,
    (CASE WHEN ead_realized LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(ead_realized, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(ead_realized, '%$', ''), ',', '') AS DOUBLE) END) AS ead_realized,
    (facility_id IS NOT NULL AND regexp_full_match(facility_id, '[0-9]+') AND TRY_CAST(facility_id AS BIGINT) IS NOT NULL) AS ok_facility_id,
    (customer_id IS NOT NULL AND regexp_full_match(customer_id, '[0-9]+') AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL) AS ok_customer_id,
    (CAST(COALESCE(CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(obs_date, '%Y-%m-%d') END, CASE WHEN regexp_full_match(obs_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(obs_date, '%d/%m/%Y') END, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_STRPTIME(obs_date, '%Y%m%d') END) AS DATE) IS NOT NULL) AS ok_obs_date,
    TRUE AS ok_segment,
    TRUE AS ok_industry,
    TRUE AS ok_region,
    (rating_grade IS NULL OR (regexp_full_match(rating_grade, '[0-9]+') AND TRY_CAST(rating_grade AS INTEGER) BETWEEN 1 AND 10)) AS ok_rating_grade,
    (predicted_pd IS NULL OR (regexp_full_match(predicted_pd, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?') AND TRY_CAST(REPLACE(regexp_replace(predicted_pd, '%$', ''), ',', '') AS DOUBLE) IS NOT NULL)) AS ok_predicted_pd,
    (default_12m IS NULL OR UPPER(default_12m) IN ('0', 'N', '1', 'Y', 'UNKNOWN')) AS ok_default_12m,
    (predicted_lgd IS NULL OR (regexp_full_match(predicted_lgd, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?') AND TRY_CAST(REPLACE(regexp_replace(predicted_lgd, '%$', ''), ',', '') AS DOUBLE) IS NOT NULL)) AS ok_predicted_lgd,
    (realized_lgd IS NULL OR (regexp_full_match(realized_lgd, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?') AND TRY_CAST(REPLACE(regexp_replace(realized_lgd, '%$', ''), ',', '') AS DOUBLE) IS NOT NULL)) AS ok_realized_lgd,
    ((recovery_months IS NULL OR (regexp_full_match(recovery_months, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?') AND TRY_CAST(REPLACE(regexp_replace(recovery_months, '%$', ''), ',', '') AS DOUBLE) IS NOT NULL)) AND (recovery_months IS NULL OR (CASE WHEN recovery_months LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(recovery_months, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(recovery_months, '%$', ''), ',', '') AS DOUBLE) END) = FLOOR((CASE WHEN recovery_months LIKE '%\%' ESCAPE '\' THEN TRY_CAST(REPLACE(regexp_replace(recovery_months, '%$', ''), ',', '') AS DOUBLE) / 100.0 ELSE TRY_CAST(REPLACE(regexp_replace(recovery_months, '%$', ''), ',', '') AS DOUBLE) END)))) AS ok_recovery_months,
    (credit_limit IS NULL OR (regexp_full_match(credit_limit, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?') AND TRY_CAST(REPLACE(regexp_replace(credit_limit, '%$', ''), ',', '') AS DOUBLE) IS NOT NULL)) AS ok_credit_limit,
    (current_drawn IS NULL OR (regexp_full_match(current_drawn, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?') AND TRY_CAST(REPLACE(regexp_replace(current_drawn, '%$', ''), ',', '') AS DOUBLE) IS NOT NULL)) AS ok_current_drawn,
    (predicted_ccf IS NULL OR (regexp_full_match(predicted_ccf, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?') AND TRY_CAST(REPLACE(regexp_replace(predicted_ccf, '%$', ''), ',', '') AS DOUBLE) IS NOT NULL)) AS ok_predicted_ccf,
    (ead_realized IS NULL OR (regexp_full_match(ead_realized, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?') AND TRY_CAST(REPLACE(regexp_replace(ead_realized, '%$', ''), ',', '') AS DOUBLE) IS NOT NULL)) AS ok_ead_realized
  FROM c
),
validated AS (SELECT *, CASE WHEN NOT ok_facility_id THEN 'facility_id' WHEN NOT ok_customer_id THEN 'customer_id' WHEN NOT ok_obs_date THEN 'obs_date' WHEN NOT ok_segment THEN 'segment' WHEN NOT ok_industry THEN 'industry' WHEN NOT ok_region THEN 'region' WHEN NOT ok_rating_grade THEN 'rating_grade' WHEN NOT ok_predicted_pd THEN 'predicted_pd' WHEN NOT ok_default_12m THEN 'default_12m' WHEN NOT ok_predicted_lgd THEN 'predicted_lgd' WHEN NOT ok_realized_lgd THEN 'realized_lgd' WHEN NOT ok_recovery_months THEN 'recovery_months' WHEN NOT ok_credit_limit THEN 'credit_limit' WHEN NOT ok_current_drawn THEN 'current_drawn' WHEN NOT ok_predicted_ccf THEN 'predicted_ccf' WHEN NOT ok_ead_realized THEN 'ead_realized' END AS failing_column FROM v),
per_file AS (SELECT file_name, COUNT(*) AS n_lines FROM validated GROUP BY 1),
rej AS (SELECT file_name, failing_column, COUNT(*) AS n_rejected FROM validated WHERE failing_column IS NOT NULL GROUP BY 1, 2)
SELECT r.file_name, r.failing_column, r.n_rejected, p.n_lines, 100.0 * r.n_rejected / p.n_lines AS reject_pct
FROM rej r JOIN per_file p USING (file_name)
