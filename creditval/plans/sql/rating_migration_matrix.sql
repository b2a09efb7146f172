-- Moves of facilities between the last grade of one calendar year and that of the next.
WITH cur AS (
  SELECT * REPLACE (CASE WHEN isnan(predicted_pd) THEN NULL ELSE predicted_pd END AS predicted_pd)
  FROM (SELECT * FROM loan_portfolio QUALIFY row_number() OVER (PARTITION BY facility_id, obs_date ORDER BY loaded_at DESC) = 1)
),
yearly AS (SELECT facility_id, year(obs_date) AS y, arg_max(rating_grade, obs_date) AS grade FROM cur WHERE rating_grade IS NOT NULL GROUP BY ALL),
moves AS (
  SELECT a.y AS from_year, a.grade AS from_grade, b.grade AS to_grade, COUNT(*) AS n_facilities
  FROM yearly a JOIN yearly b ON a.facility_id = b.facility_id AND b.y = a.y + 1 GROUP BY ALL
)
SELECT *, 100.0 * n_facilities / SUM(n_facilities) OVER (PARTITION BY from_year, from_grade) AS share_pct FROM moves
