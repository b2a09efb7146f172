-- Least-squares line of observed rate on mean PD across the deciles.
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
binned AS (
  SELECT *, CAST(FLOOR((rank() OVER (ORDER BY predicted_pd) + (COUNT(*) OVER (PARTITION BY predicted_pd) - 1) / 2.0)
                       * 10 / (COUNT(*) OVER () + 1)) AS INTEGER) AS bin
  FROM cur WHERE predicted_pd IS NOT NULL
),
d AS (SELECT AVG(predicted_pd) AS x, AVG(default_12m) AS y FROM binned GROUP BY bin),
p AS (SELECT * FROM d WHERE y IS NOT NULL),
a AS (SELECT COUNT(*) AS n_points, VAR_POP(x) AS vx, COVAR_POP(x, y) AS cxy, AVG(x) AS mx, AVG(y) AS my FROM p),
s AS (SELECT n_points, CASE WHEN n_points >= 2 AND vx > 0 THEN cxy / vx END AS slope, mx, my FROM a)
SELECT n_points, slope, my - slope * mx AS intercept, slope BETWEEN 0.8 AND 1.2 AS slope_ok,
       ABS(my - slope * mx) <= 0.02 AS intercept_ok
FROM s
