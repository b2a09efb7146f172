-- Rows repeating (facility_id, obs_date); NULL keys equal each other.
WITH k AS (SELECT facility_id, obs_date, COUNT(*) AS c FROM loan_portfolio GROUP BY 1, 2),
a AS (SELECT CAST(SUM(c) AS BIGINT) AS n_total, COUNT(*) AS n_unique FROM k)
SELECT n_total, n_unique, n_total - n_unique AS n_dupes, 100.0 * (n_total - n_unique) / n_total AS dupe_pct,
       CASE WHEN n_total = n_unique THEN 'PASS' WHEN 100.0 * (n_total - n_unique) / n_total > 1 THEN 'FAIL' ELSE 'WARNING' END AS result
FROM a
