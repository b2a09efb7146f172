-- Every slice by grouping sets; RED ones that lie in no other RED one.
WITH cur AS (
  SELECT * REPLACE (CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS predicted_pd)
  FROM (SELECT * FROM loan_portfolio QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) = 1)
),
named AS (SELECT UPPER(TRIM(segment)) AS s, UPPER(TRIM(industry)) AS i, UPPER(TRIM(region)) AS r, CAST(rating_grade AS VARCHAR) AS g, predicted_pd, default_12m FROM cur),
slices AS (
  SELECT s, i, r, g, GROUPING(s) AS fs, GROUPING(i) AS fi, GROUPING(r) AS fr, GROUPING(g) AS fg, COUNT(*) AS n_obs, SUM(default_12m) AS n_defaults,
         100 * AVG(predicted_pd) AS predicted_pd_pct, 100 * AVG(default_12m) AS observed_dr_pct
  FROM named GROUP BY CUBE (s, i, r, g)
),
red AS (
  SELECT *, observed_dr_pct - predicted_pd_pct AS bias_pct FROM slices
  WHERE n_obs >= 1000 AND fs + fi + fr + fg < 4 AND (s IS NULL) = (fs = 1) AND (i IS NULL) = (fi = 1) AND (r IS NULL) = (fr = 1) AND (g IS NULL) = (fg = 1)
    AND ROUND(ABS(observed_dr_pct - predicted_pd_pct) / 100, 12) > 0.02
)
SELECT s AS segment, i AS industry, r AS region, g AS rating_grade, n_obs, n_defaults, predicted_pd_pct, observed_dr_pct, bias_pct
FROM red a
WHERE NOT EXISTS (
  SELECT 1 FROM red b
  WHERE b.fs + b.fi + b.fr + b.fg > a.fs + a.fi + a.fr + a.fg
    AND (b.fs = 1 OR b.s = a.s) AND (b.fi = 1 OR b.i = a.i) AND (b.fr = 1 OR b.r = a.r) AND (b.fg = 1 OR b.g = a.g)
)
