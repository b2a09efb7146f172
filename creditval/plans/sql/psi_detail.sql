-- PSI components per comparison year and PD bin, bins anchored on the 2021 base.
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
split AS (
  SELECT predicted_pd, CAST(YEAR(obs_date) AS VARCHAR) AS period, YEAR(obs_date) = 2021 AS is_base
  FROM cur WHERE YEAR(obs_date) >= 2021
),
base AS (SELECT predicted_pd FROM split WHERE is_base),
base_binned AS (
  SELECT predicted_pd, CAST(FLOOR((rank() OVER (ORDER BY predicted_pd) + (COUNT(*) OVER (PARTITION BY predicted_pd) - 1) / 2.0)
                       * 10 / (COUNT(*) OVER () + 1)) AS INTEGER) AS bin
  FROM base WHERE predicted_pd IS NOT NULL
),
edges AS (SELECT bin, MAX(predicted_pd) AS edge FROM base_binned GROUP BY bin),
assigned AS (
  SELECT s.period, s.is_base,
         CASE WHEN s.predicted_pd IS NULL THEN NULL
              ELSE COALESCE((SELECT e.bin FROM edges e WHERE e.edge >= s.predicted_pd ORDER BY e.edge LIMIT 1),
                            (SELECT e.bin FROM edges e ORDER BY e.edge DESC LIMIT 1)) END AS bin
  FROM split s
),
cnt AS (SELECT period, is_base, bin, COUNT(*) AS n FROM assigned GROUP BY 1, 2, 3),
shares AS (SELECT *, n * 1.0 / SUM(n) OVER (PARTITION BY period, is_base) AS share FROM cnt),
b AS (SELECT bin, share AS base_pct FROM shares WHERE is_base),
c AS (SELECT period, bin, share AS comp_pct FROM shares WHERE NOT is_base),
periods AS (SELECT DISTINCT period FROM c),
grid AS (SELECT p.period, b.bin, b.base_pct FROM periods p, b),
j AS (
  SELECT COALESCE(g.period, c.period) AS period, COALESCE(g.bin, c.bin) AS score_bin,
         COALESCE(g.base_pct, 0.0001) AS base_pct, COALESCE(c.comp_pct, 0.0001) AS comp_pct
  FROM grid g FULL OUTER JOIN c ON g.period = c.period AND g.bin IS NOT DISTINCT FROM c.bin
),
detail AS (
  SELECT period, score_bin, base_pct, comp_pct, (comp_pct - base_pct) * LN(comp_pct / base_pct) AS psi_component
  FROM j WHERE (SELECT COUNT(*) FROM split WHERE is_base) >= 100
)
SELECT * FROM detail
