-- Override decisions per UTC month and cleaned decision: counts, distinct pairs and mean PDs.
SELECT CAST(date_trunc('month', timezone('UTC', decided_at)) AS DATE) AS decision_month,
       UPPER(TRIM(decision)) AS decision,
       COUNT(*) AS n_decisions,
       COUNT(DISTINCT (facility_id, obs_date)) AS n_pairs,
       AVG(CASE WHEN isnan(pd_model) THEN NULL ELSE pd_model END) AS avg_pd_model,
       AVG(CASE WHEN isnan(pd_final) THEN NULL ELSE pd_final END) AS avg_pd_final
FROM override_log
GROUP BY 1, 2
