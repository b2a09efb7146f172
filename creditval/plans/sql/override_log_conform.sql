-- Latest approved override with a final PD per facility and observation date.
WITH eff AS (
  SELECT facility_id, obs_date, override_id, pd_model, pd_final, decided_at FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY decided_at DESC, override_id DESC) AS rn
    FROM override_log WHERE UPPER(TRIM(decision)) = 'APPROVED' AND pd_final IS NOT NULL)
  WHERE rn = 1
),
nd AS (SELECT facility_id, obs_date, COUNT(*) AS n_decisions FROM override_log GROUP BY 1, 2),
inp AS (SELECT DISTINCT facility_id, obs_date FROM loan_portfolio)
SELECT e.facility_id, e.obs_date, e.override_id, e.pd_model, e.pd_final, e.decided_at, nd.n_decisions,
       inp.facility_id IS NOT NULL AS in_portfolio
FROM eff e JOIN nd USING (facility_id, obs_date)
LEFT JOIN inp ON e.facility_id = inp.facility_id AND e.obs_date = inp.obs_date
