-- PDs outside [0.0003, 1]; NULL and NaN are not checked.
WITH v AS (SELECT CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS x FROM loan_portfolio)
SELECT COUNT(x) AS n_checked, COUNT(*) FILTER (WHERE x < 0.0003 OR x > 1) AS n_violations,
       CASE WHEN COUNT(*) FILTER (WHERE x < 0.0003 OR x > 1) > 0 THEN 'FAIL' ELSE 'PASS' END AS result
FROM v
